WITH RECURSIVE held AS (
    SELECT DISTINCT site_id, channel, ts, value FROM readings WHERE isfinite(ts) AND isfinite(value) AND value > 0
), links AS (
    SELECT DISTINCT a.site_id, b.site_id AS other_site_id
    FROM held a JOIN held b USING (channel, ts, value)
    WHERE a.site_id != b.site_id
    GROUP BY a.site_id, b.site_id, channel HAVING count(DISTINCT value) >= 24
), reachable AS (
    SELECT site_id, other_site_id FROM links
    UNION
    SELECT r.site_id, l.other_site_id FROM reachable r JOIN links l ON l.site_id = r.other_site_id
)
SELECT site_id, min(other_site_id) AS group_id, count(*) AS group_size, direct_links
FROM reachable JOIN (SELECT site_id, count(*) AS direct_links FROM links GROUP BY ALL) USING (site_id)
GROUP BY ALL
