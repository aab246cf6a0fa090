WITH import_readings AS (SELECT *, reading_id AS precedence FROM readings),
import_settings AS {{handled_sensors}},
import_recorded AS (SELECT * FROM hourly_stats),
rebuilt_timeline AS {{rebuilt_timeline}},
hourly_changes AS (
    SELECT site_id, metadata_id AS sensor_id,
        count(*) FILTER (origin != 'recorded') AS inserted,
        count(*) FILTER (origin = 'recorded' AND (old_sum IS NULL
            OR abs(new_sum::VARCHAR::DECIMAL(37, 15) - old_sum::VARCHAR::DECIMAL(37, 15)) > 0.0005)) AS updated
    FROM rebuilt_timeline WHERE repair != 'baseline' GROUP BY ALL
), shifts AS (
    SELECT site_id, metadata_id AS sensor_id, count(*) AS shifted
    FROM {{shifted_short_term}}
    WHERE abs(sum::VARCHAR::DECIMAL(37, 15) - old_sum::VARCHAR::DECIMAL(37, 15)) > 0.0005 GROUP BY ALL
), old_totals AS (
    SELECT site_id, metadata_id AS sensor_id, arg_max(sum, start_ts) AS old_total
    FROM hourly_stats WHERE sum IS NOT NULL GROUP BY ALL
), new_totals AS (
    SELECT site_id, metadata_id AS sensor_id, arg_max(sum, start_ts) AS new_total
    FROM {{upserted_hourly}} WHERE sum IS NOT NULL GROUP BY ALL
)
SELECT site_id, channel, sensor_id,
    correction > 0 AND count(*) OVER (PARTITION BY site_id, sensor_id) = 1 AS handled,
    coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated, coalesce(shifted, 0) AS shifted,
    old_total, new_total
FROM sensors
LEFT JOIN hourly_changes USING (site_id, sensor_id)
LEFT JOIN shifts USING (site_id, sensor_id)
LEFT JOIN old_totals USING (site_id, sensor_id)
LEFT JOIN new_totals USING (site_id, sensor_id)
