WITH hours AS (
    SELECT coalesce(district, 'unknown') AS district, start_ts::BIGINT AS hour_ts,
        count(DISTINCT site_id) AS site_count,
        sum(if(starts_with(channel, 'elec_feed_in'), kwh, 0)) AS taken,
        sum(if(starts_with(channel, 'elec_feed_out'), kwh, 0)) AS given
    FROM {{counted_usage}} LEFT JOIN sites USING (site_id)
    WHERE kwh IS NOT NULL AND start_ts % 3600 = 0 AND regexp_matches(channel, '^elec_feed_(in|out)')
    GROUP BY ALL
)
SELECT district, hour_ts, site_count, taken::DOUBLE AS kwh_in, given::DOUBLE AS kwh_out,
    (taken - given)::DOUBLE AS net_kwh,
    avg(taken) OVER (PARTITION BY district ORDER BY hour_ts RANGE 82800 PRECEDING) AS trailing_kwh_in
FROM hours
