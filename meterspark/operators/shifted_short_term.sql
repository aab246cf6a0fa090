-- The five-minute table after the import whose timeline is the table rebuilt_timeline.
WITH offsets AS (
    SELECT s.site_id, s.metadata_id,
        t.new_sum::VARCHAR::DECIMAL(36, 15) - s.sum::VARCHAR::DECIMAL(36, 15) AS sum_offset
    FROM short_term_stats s
    JOIN rebuilt_timeline t ON t.site_id = s.site_id AND t.metadata_id = s.metadata_id AND t.ts = s.start_ts
    WHERE t.repair != 'baseline'
    QUALIFY row_number() OVER (PARTITION BY s.site_id, s.metadata_id ORDER BY s.start_ts DESC) = 1
)
SELECT id, site_id, metadata_id, start_ts, created_ts, state,
    coalesce(round(s.sum::VARCHAR::DECIMAL(36, 15) + sum_offset, 6)::DOUBLE, s.sum) AS sum, mean, s.sum AS old_sum
FROM short_term_stats s LEFT JOIN offsets USING (site_id, metadata_id)
