WITH first_hours AS (
    SELECT * FROM hourly_stats QUALIFY row_number() OVER (PARTITION BY site_id, metadata_id ORDER BY start_ts) = 1
), seams AS (
    SELECT i.site_id, channel, ts AS last_import_ts, start_ts AS first_recorded_ts,
        round(state::VARCHAR::DECIMAL(37, 15) - value::VARCHAR::DECIMAL(37, 15), 3) AS moved,
        CASE WHEN sum >= 0 THEN if(sum > cutoff_invalid_value, 0, round(sum::VARCHAR::DECIMAL(37, 15), 3)) END AS booked
    FROM {{clean_history}} i
    JOIN first_hours h ON h.site_id = i.site_id AND h.metadata_id = i.sensor_id AND i.ts < h.start_ts
    QUALIFY row_number() OVER (PARTITION BY i.site_id, channel ORDER BY ts DESC) = 1
)
SELECT * EXCLUDE (moved, booked), moved::DOUBLE AS meter_change, booked::DOUBLE AS counted,
    (moved - booked)::DOUBLE AS unbooked
FROM seams
