SELECT site_id, channel, resolution, ts, count(*) AS reading_count, count(DISTINCT value) AS value_count,
    arg_min(value, reading_id) AS first_loaded, arg_max(value, reading_id) AS last_loaded,
    round(max(value::VARCHAR::DECIMAL(37, 15)) - min(value::VARCHAR::DECIMAL(37, 15)), 3)::DOUBLE AS spread
FROM {{plausible_readings}}
GROUP BY ALL HAVING value_count > 1
