SELECT grain, site_id, metadata_id, start_ts, action, r.created_ts, r.state,
    c.sum AS old_sum, if(action = 'delete', NULL, r.sum) AS sum
FROM {{restore_from_snapshot}} r LEFT JOIN {{current_statistics}} c USING (site_id, metadata_id, grain, start_ts)
WHERE action != 'keep'
