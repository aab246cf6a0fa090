WITH steps AS (
    SELECT site_id, metadata_id, start_ts, sum,
        timezone(coalesce(time_zone, 'UTC'), to_timestamp(floor(start_ts)))::DATE AS usage_date,
        sum::VARCHAR::DECIMAL(37, 15)
            - lag(sum::VARCHAR::DECIMAL(37, 15)) OVER (PARTITION BY site_id, metadata_id ORDER BY start_ts) AS step
    FROM hourly_stats LEFT JOIN {{site_zones}} USING (site_id)
    WHERE isfinite(sum) AND start_ts BETWEEN 0 AND 4102358400
)
SELECT site_id, metadata_id, usage_date, count(*) AS row_count,
    round(coalesce(sum(step), 0), 3)::DOUBLE AS usage, arg_max(sum, start_ts) AS end_sum
FROM steps GROUP BY ALL
