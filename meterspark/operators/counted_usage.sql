-- Each settings row's plausible hourly usage; also in kWh where the sensor's unit is one of energy.
SELECT u.site_id, s.channel, u.start_ts, u.usage,
    u.usage * CASE m.unit_of_measurement WHEN 'Wh' THEN 0.001 WHEN 'kWh' THEN 1.0 WHEN 'MWh' THEN 1000.0 END AS kwh
FROM {{hourly_usage}} u
JOIN sensors s ON s.site_id = u.site_id AND s.sensor_id = u.metadata_id
LEFT JOIN stats_meta m ON m.site_id = u.site_id AND m.id = u.metadata_id
WHERE u.usage::DOUBLE BETWEEN 0 AND s.cutoff_invalid_value
