WITH counted AS (
    SELECT * FROM {{solar_elements}} WHERE ts IS NOT NULL QUALIFY file_id = max(file_id) OVER (PARTITION BY site_id, ts)
), hours AS (
    SELECT site_id, ts - ts % 3600 AS hour_ts, count(*) AS interval_count,
        sum(coalesce(value::VARCHAR::DECIMAL(37, 15), 0)) AS used
    FROM counted GROUP BY ALL
)
SELECT site_id, hour_ts, interval_count, round(used, 3)::DOUBLE AS usage,
    round(sum(used) OVER (PARTITION BY site_id ORDER BY hour_ts), 3)::DOUBLE AS value
FROM hours
