WITH hours AS (
    SELECT site_id, start_ts::BIGINT AS hour_ts, sum(kwh)::DOUBLE AS kwh
    FROM {{counted_usage}}
    WHERE kwh IS NOT NULL AND starts_with(channel, 'elec_feed_in')
        AND start_ts % 3600 = 0 AND start_ts BETWEEN 0 AND 4102358400
    GROUP BY ALL
)
SELECT site_id, date_trunc('month', make_timestamp(hour_ts * 1000000))::DATE AS month_start,
    (row_number() OVER (PARTITION BY site_id, month_start ORDER BY kwh DESC, hour_ts))::INTEGER AS place, hour_ts, kwh
FROM hours QUALIFY place <= 3
