SELECT i.site_id, channel, count(*) AS pairs,
    round(max(abs(value::VARCHAR::DECIMAL(37, 15) - state::VARCHAR::DECIMAL(37, 15))), 3)::DOUBLE AS max_difference,
    median(value / state) AS median_ratio,
    CASE
        WHEN median_ratio BETWEEN 0.99 AND 1.01 THEN 'agrees'
        WHEN median_ratio >= 500 OR median_ratio <= 0.002 THEN 'wrong_unit'
        ELSE 'differs'
    END AS verdict
FROM {{clean_history}} i
JOIN hourly_stats h ON h.site_id = i.site_id AND h.metadata_id = i.sensor_id AND h.start_ts + 3600 = i.ts
WHERE value > 0 AND state > 0
GROUP BY i.site_id, channel
