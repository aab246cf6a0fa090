WITH found AS (
    SELECT r.*, m.id AS sensor_id, m.unit_of_measurement AS unit
    FROM sensor_requests r LEFT JOIN stats_meta m USING (site_id, statistic_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY m.id) = 1
), judged AS (
    SELECT f.*, t.size AS target_size, s.size AS source_size,
        CASE
            WHEN sensor_id IS NULL THEN 'not_found'
            WHEN t.size IS NULL THEN 'unknown_target_unit'
            WHEN correction IS NOT NULL THEN 'ok'
            WHEN s.size IS NULL THEN 'unknown_source_unit'
            WHEN s.is_energy != t.is_energy THEN 'incompatible_units'
            ELSE 'ok'
        END AS status
    FROM found f LEFT JOIN {{unit_sizes}} t ON t.unit = f.unit LEFT JOIN {{unit_sizes}} s ON s.unit = f.source_unit
)
SELECT request_id, site_id, channel, sensor_id, unit,
    if(status = 'ok', coalesce(correction, target_size / source_size), NULL) AS correction,
    if(status = 'ok', coalesce(cutoff_new_meter, 25000 / target_size), NULL) AS cutoff_new_meter,
    if(status = 'ok', coalesce(cutoff_invalid_value, 1000000 / target_size), NULL) AS cutoff_invalid_value,
    status
FROM judged
