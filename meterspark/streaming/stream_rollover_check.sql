SELECT h.site_id, h.metadata_id, h.start_ts, h.sum AS hourly_sum, s.sum AS short_term_sum,
    round(h.sum::VARCHAR::DECIMAL(37, 15) - s.sum::VARCHAR::DECIMAL(37, 15), 3)::DOUBLE AS difference,
    difference != 0 AS drifted
FROM hourly_stats h
JOIN short_term_stats s ON s.site_id = h.site_id AND s.metadata_id = h.metadata_id AND s.start_ts = h.start_ts + 3300
WHERE isfinite(h.sum) AND isfinite(s.sum)
