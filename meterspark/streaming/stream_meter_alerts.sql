WITH steps AS (
    SELECT s.*, start_ts, state, round(state::VARCHAR::DECIMAL(37, 15)
        - lag(state::VARCHAR::DECIMAL(37, 15))
            OVER (PARTITION BY s.site_id, channel ORDER BY start_ts), 3)::DOUBLE AS delta
    FROM sensors s JOIN short_term_stats t ON t.site_id = s.site_id AND t.metadata_id = s.sensor_id
    WHERE isfinite(state)
)
SELECT site_id, channel, start_ts, state, delta,
    CASE
        WHEN delta < 0 AND state < cutoff_new_meter THEN 'reset'
        WHEN delta < 0 THEN 'negative'
        WHEN delta > cutoff_invalid_value THEN 'too_large'
    END AS kind
FROM steps WHERE kind IS NOT NULL
