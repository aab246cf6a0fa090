WITH saved AS (SELECT DISTINCT *, true AS there FROM stats_snapshot WHERE grain IN ('hourly', 'short_term')),
present AS (SELECT *, true AS there FROM {{current_statistics}} SEMI JOIN saved USING (site_id, metadata_id, grain))
SELECT site_id, metadata_id, grain, start_ts,
    if(s.there, s.created_ts, p.created_ts) AS created_ts,
    if(s.there, s.state, p.state) AS state,
    if(s.there, s.sum, p.sum) AS sum,
    CASE
        WHEN p.there IS NULL THEN 'insert'
        WHEN s.there IS NULL THEN 'delete'
        WHEN (s.created_ts, s.state, s.sum) IS DISTINCT FROM (p.created_ts, p.state, p.sum) THEN 'update'
        ELSE 'keep'
    END AS action
FROM saved s FULL JOIN present p USING (site_id, metadata_id, grain, start_ts)
