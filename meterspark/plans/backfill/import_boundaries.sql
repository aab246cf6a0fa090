SELECT site_id, channel, sensor_id, first_low_ts, first_high_ts, first_recorded_ts, baseline_ts
FROM {{handled_sensors}}
LEFT JOIN (
    SELECT site_id, channel,
        min(round(ts)) FILTER (resolution = 'low') AS first_low_ts,
        min(round(ts)) FILTER (resolution = 'high') AS first_high_ts
    FROM readings WHERE isfinite(ts) AND isfinite(value) GROUP BY ALL
) USING (site_id, channel)
LEFT JOIN (
    SELECT site_id, metadata_id AS sensor_id, min(start_ts) AS first_recorded_ts FROM hourly_stats GROUP BY ALL
) USING (site_id, sensor_id)
LEFT JOIN (
    SELECT site_id, metadata_id AS sensor_id, ts AS baseline_ts FROM {{timeline_repair_audit}} WHERE repair = 'baseline'
) USING (site_id, sensor_id)
