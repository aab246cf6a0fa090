SELECT site_id, channel, resolution, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM readings
GROUP BY site_id, channel, resolution
QUALIFY row_estimate >= 0.01 * total_rows
