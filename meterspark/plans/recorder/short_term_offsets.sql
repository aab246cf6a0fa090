WITH anchors AS (
    SELECT site_id, metadata_id, start_ts AS anchor_ts, h.sum AS hourly_sum, s.sum AS short_term_sum
    FROM hourly_stats h JOIN short_term_stats s USING (site_id, metadata_id, start_ts)
    QUALIFY row_number() OVER (PARTITION BY site_id, metadata_id ORDER BY start_ts DESC) = 1
)
SELECT site_id, metadata_id, anchor_ts, hourly_sum, short_term_sum,
    round(hourly_sum::VARCHAR::DECIMAL(37, 15) - short_term_sum::VARCHAR::DECIMAL(37, 15), 6)::DOUBLE AS sum_offset,
    short_term_rows
FROM (SELECT site_id, metadata_id, count(*) AS short_term_rows FROM short_term_stats GROUP BY ALL HAVING count(sum) > 0)
LEFT JOIN anchors USING (site_id, metadata_id)
