WITH converted AS (
    SELECT u.site_id, channel, month_start, usage * if(starts_with(channel, 'elec_'),
        CASE unit_of_measurement WHEN 'Wh' THEN 0.001 WHEN 'kWh' THEN 1.0 WHEN 'MWh' THEN 1000.0 END,
        CASE unit_of_measurement WHEN 'L' THEN 0.001 WHEN 'm³' THEN 1.0 END) AS amount,
        CASE
            WHEN channel IN ('elec_feed_in_tariff_1', 'elec_feed_in_tariff_2') THEN 'grid_in'
            WHEN channel IN ('elec_feed_out_tariff_1', 'elec_feed_out_tariff_2') THEN 'grid_out'
            WHEN channel IN ('elec_solar', 'gas', 'water') THEN channel
        END AS item
    FROM {{imported_months}} u JOIN stats_meta m ON m.site_id = u.site_id AND m.id = u.sensor_id
)
SELECT site_id, month_start,
    sum(if(item = 'grid_in', amount, 0))::DOUBLE AS grid_in,
    sum(if(item = 'grid_out', amount, 0))::DOUBLE AS grid_out,
    sum(if(item = 'elec_solar', amount, 0))::DOUBLE AS solar,
    sum(if(item = 'gas', amount, 0))::DOUBLE AS gas,
    sum(if(item = 'water', amount, 0))::DOUBLE AS water,
    sum(CASE item WHEN 'grid_in' THEN amount WHEN 'elec_solar' THEN amount WHEN 'grid_out' THEN -amount ELSE 0 END)
        ::DOUBLE AS home_use
FROM converted WHERE amount IS NOT NULL AND item IS NOT NULL GROUP BY ALL
