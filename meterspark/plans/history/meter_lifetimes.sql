WITH marked AS (
    SELECT *, coalesce(change < 0 AND value < cutoff_new_meter, false) AS replaced, if(replaced, value, change) AS used
    FROM {{clean_history}}
), numbered AS (
    SELECT *, 1 + (sum(replaced::INTEGER) OVER (PARTITION BY site_id, channel ORDER BY ts))::BIGINT AS meter_no
    FROM marked
)
SELECT site_id, channel, meter_no, min(ts) AS first_ts, max(ts) AS last_ts,
    arg_min(value, ts) AS start_value, arg_max(value, ts) AS end_value, count(*) AS row_count,
    sum(if(used BETWEEN 0 AND cutoff_invalid_value, used, 0)::DECIMAL(24, 3))::DOUBLE AS usage
FROM numbered GROUP BY ALL
