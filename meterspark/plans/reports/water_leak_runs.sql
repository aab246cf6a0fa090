WITH flowing AS (
    SELECT site_id, start_ts::BIGINT AS hour_ts, usage,
        start_ts - 3600 * row_number() OVER (PARTITION BY site_id ORDER BY start_ts) AS run
    FROM {{counted_usage}} WHERE channel = 'water' AND start_ts % 3600 = 0 AND usage > 0
)
SELECT site_id, min(hour_ts) AS from_ts, max(hour_ts) AS to_ts, count(*) AS hour_count,
    sum(usage)::DOUBLE AS total_usage, min(usage)::DOUBLE AS least_usage
FROM flowing GROUP BY site_id, run HAVING hour_count >= 24
