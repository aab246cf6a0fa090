WITH outages AS (
    SELECT s.site_id, channel, lag(start_ts) OVER w AS from_ts, start_ts AS to_ts,
        round(sum::VARCHAR::DECIMAL(37, 15) - lag(sum::VARCHAR::DECIMAL(37, 15)) OVER w, 3)::DOUBLE AS sum_change
    FROM sensors s JOIN hourly_stats h ON h.site_id = s.site_id AND h.metadata_id = s.sensor_id
    WHERE isfinite(sum)
    WINDOW w AS (PARTITION BY s.site_id, channel ORDER BY start_ts)
    QUALIFY to_ts - from_ts > 3600
)
SELECT o.*, count(DISTINCT round(r.ts)) AS staged_readings
FROM outages o
LEFT JOIN (SELECT * FROM readings WHERE isfinite(value)) r
    ON r.site_id = o.site_id AND r.channel = o.channel AND round(r.ts) > from_ts AND round(r.ts) < to_ts
GROUP BY ALL
