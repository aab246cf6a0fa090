WITH times AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS size
    FROM (
        SELECT site_id, layout, file_id, ts FROM {{csv_rows}}
        WHERE layout IN ('interval_csv', 'inverter_csv') AND NOT is_header AND ts BETWEEN 0 AND 4102358400
        UNION
        SELECT site_id, 'solar_json', file_id, ts FROM {{solar_elements}} WHERE ts IS NOT NULL
    )
)
SELECT a.file_id, b.file_id AS other_file_id, site_id, layout, count(*) AS shared_times,
    min(ts) AS first_ts, max(ts) AS last_ts, count(*) = greatest(a.size, b.size) AS same_times
FROM times a JOIN times b USING (site_id, layout, ts)
WHERE a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, site_id, layout, a.size, b.size
