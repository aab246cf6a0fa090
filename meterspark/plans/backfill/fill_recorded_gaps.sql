WITH gaps AS (
    SELECT s.site_id, channel, metadata_id, lag(start_ts) OVER w AS from_ts, start_ts AS to_ts,
        lag(sum) OVER w AS opening_sum, sum AS closing_sum
    FROM {{handled_sensors}} s JOIN hourly_stats h ON h.site_id = s.site_id AND h.metadata_id = s.sensor_id
    WHERE isfinite(sum)
    WINDOW w AS (PARTITION BY s.site_id, channel ORDER BY start_ts)
    QUALIFY to_ts - from_ts > 3600 AND closing_sum >= opening_sum
), steps AS (
    SELECT g.*, ts, value, cutoff_invalid_value, (ceil(ts / 3600) - 1) * 3600 AS start_ts,
        if(change < 0 AND value < cutoff_new_meter, value, change) AS delta
    FROM gaps g JOIN {{clean_history}} USING (site_id, channel)
    WHERE previous_ts >= from_ts + 3600 AND (ceil(ts / 3600) - 1) * 3600 < to_ts
), hours AS (
    SELECT *, sum(if(delta < 0 OR delta > cutoff_invalid_value, 0, delta)::DECIMAL(20, 3))
        OVER (PARTITION BY site_id, channel, from_ts ORDER BY ts) AS used
    FROM steps
    QUALIFY row_number() OVER (PARTITION BY site_id, channel, start_ts ORDER BY ts DESC) = 1
)
SELECT site_id, metadata_id, start_ts, start_ts AS created_ts, value AS state,
    least(greatest(round(opening_sum::VARCHAR::DECIMAL(35, 15) + used::DECIMAL(20, 3), 3)::DOUBLE, opening_sum), closing_sum) AS sum,
    NULL::DOUBLE AS mean, true AS inserted
FROM hours ANTI JOIN hourly_stats USING (site_id, metadata_id, start_ts)
UNION ALL
SELECT site_id, metadata_id, start_ts, created_ts, state, sum, mean, false FROM hourly_stats
