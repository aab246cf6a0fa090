WITH gas AS (
    SELECT site_id, floor(start_ts / 86400) AS day, sum(usage)::DOUBLE AS gas
    FROM {{counted_usage}} WHERE channel = 'gas' AND start_ts % 3600 = 0 GROUP BY ALL HAVING count(*) = 24
), weather AS (
    SELECT h.site_id, floor(start_ts / 86400) AS day, greatest(18 - avg(mean), 0) AS degrees
    FROM hourly_stats h JOIN stats_meta m ON m.site_id = h.site_id AND m.id = h.metadata_id
    WHERE unit_of_measurement = '°C' AND isfinite(mean) GROUP BY ALL
), days AS (
    SELECT * FROM gas JOIN weather USING (site_id, day)
), lines AS (
    SELECT site_id, count(*) AS day_count,
        regr_intercept(gas, degrees) AS base_use, regr_slope(gas, degrees) AS per_degree
    FROM days GROUP BY ALL HAVING day_count >= 7 AND max(degrees) - min(degrees) > 0.001
)
SELECT site_id, day_count, base_use, per_degree, sqrt(avg(pow(gas - base_use - per_degree * degrees, 2))) AS rmse
FROM lines JOIN days USING (site_id) GROUP BY ALL
