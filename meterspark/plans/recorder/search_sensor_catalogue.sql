SELECT request_id, r.site_id, count(m.id) OVER (PARTITION BY request_id) AS candidate_count,
    m.id AS sensor_id, m.statistic_id AS suggested_name, m.unit_of_measurement AS unit
FROM (SELECT * FROM sensor_requests ANTI JOIN stats_meta USING (site_id, statistic_id)) r
LEFT JOIN stats_meta m ON m.site_id = r.site_id AND trim(r.statistic_id, ' ') != '' AND contains(
    translate(m.statistic_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    translate(trim(r.statistic_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY length(m.statistic_id), m.id) = 1
