WITH households AS (
    SELECT site_id, coalesce(district, 'unknown') AS area, coalesce(dwelling, 'unknown') AS house,
        sum(kwh) AS kwh_total, 24 * sum(kwh)::DOUBLE / count(DISTINCT start_ts) AS daily_kwh
    FROM {{counted_usage}} LEFT JOIN sites USING (site_id)
    WHERE kwh IS NOT NULL AND starts_with(channel, 'elec_feed_in')
    GROUP BY ALL
)
SELECT ['both', 'district', 'dwelling', 'fleet'][grouping(area, house) + 1] AS scope,
    coalesce(area, 'all') AS district, coalesce(house, 'all') AS dwelling,
    count(*) AS site_count, sum(kwh_total)::DOUBLE AS total_kwh, median(daily_kwh) AS median_daily_kwh
FROM households GROUP BY CUBE (area, house) HAVING count(*) > 0
