-- The hourly table after the import whose timeline is the table rebuilt_timeline.
SELECT h.site_id, h.metadata_id, h.start_ts, h.created_ts, h.state, coalesce(t.new_sum, h.sum) AS sum, h.mean,
    false AS inserted
FROM import_recorded h
LEFT JOIN rebuilt_timeline t ON t.site_id = h.site_id AND t.metadata_id = h.metadata_id AND t.ts = h.start_ts
UNION ALL
SELECT site_id, metadata_id, ts, ts, value, new_sum, NULL, true
FROM rebuilt_timeline WHERE origin != 'recorded' AND repair != 'baseline'
