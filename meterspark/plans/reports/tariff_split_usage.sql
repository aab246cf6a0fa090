WITH timed AS (
    SELECT site_id, channel, usage, timezone(coalesce(time_zone, 'UTC'), to_timestamp(floor(start_ts))) AS clock,
        isodow(clock) <= 6 AND hour(clock) BETWEEN 7 AND 22 AS peak
    FROM {{counted_usage}} LEFT JOIN {{site_zones}} USING (site_id)
    WHERE starts_with(channel, 'elec_') AND start_ts BETWEEN 0 AND 4102358400
)
SELECT site_id, channel, date_trunc('month', clock)::DATE AS month_start,
    sum(if(peak, usage, 0))::DOUBLE AS peak_usage, sum(if(peak, 0, usage))::DOUBLE AS offpeak_usage,
    sum(if(peak, usage, 0))::DOUBLE / nullif(sum(usage)::DOUBLE, 0) AS peak_share
FROM timed GROUP BY ALL
