-- Usage per handled channel and UTC month, after the import.
WITH steps AS (
    SELECT s.site_id, sensor_id, channel, make_timestamp(floor(start_ts)::BIGINT * 1000000)::DATE AS day,
        round(sum::VARCHAR::DECIMAL(37, 15)
            - lag(sum::VARCHAR::DECIMAL(37, 15), 1, 0)
                OVER (PARTITION BY s.site_id, channel ORDER BY start_ts), 3) AS step
    FROM {{backfill_hourly_stats}} h JOIN {{handled_sensors}} s ON s.site_id = h.site_id AND sensor_id = metadata_id
    WHERE sum IS NOT NULL AND start_ts BETWEEN 0 AND 4102358400
)
SELECT site_id, sensor_id, channel, date_trunc('month', day)::DATE AS month_start,
    sum(step)::DECIMAL(24, 3) AS usage, count(DISTINCT day) AS days_covered
FROM steps GROUP BY ALL
