-- The running total of the table interval_usage, per site and channel.
SELECT site_id, channel, ts, round(sum(coalesce(value::VARCHAR::DECIMAL(37, 15), 0))
    OVER (PARTITION BY site_id, channel ORDER BY ts, file_id, line_no), 3)::DOUBLE AS value
FROM interval_usage
