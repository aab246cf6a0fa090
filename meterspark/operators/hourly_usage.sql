-- Each hourly row's sum less that of exactly an hour earlier, as a decimal.
SELECT h.site_id, h.metadata_id, h.start_ts,
    round(h.sum::VARCHAR::DECIMAL(37, 15) - earlier.sum::VARCHAR::DECIMAL(37, 15), 3)::DECIMAL(24, 3) AS usage
FROM hourly_stats h
JOIN hourly_stats earlier
    ON earlier.site_id = h.site_id AND earlier.metadata_id = h.metadata_id AND earlier.start_ts = h.start_ts - 3600
WHERE isfinite(h.sum) AND isfinite(earlier.sum)
