WITH saved AS (SELECT site_id, metadata_id, grain, start_ts, created_ts, state, sum FROM stats_snapshot),
present AS (SELECT * FROM {{current_statistics}} SEMI JOIN saved USING (site_id, metadata_id))
SELECT 'old_only' AS side, * FROM (SELECT * FROM saved EXCEPT SELECT * FROM present)
UNION ALL
SELECT 'new_only', * FROM (SELECT * FROM present EXCEPT SELECT * FROM saved)
