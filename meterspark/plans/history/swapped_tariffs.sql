WITH movements AS (
    SELECT site_id, channel, timezone(coalesce(time_zone, 'UTC'), to_timestamp(previous_ts)) AS clock,
        (isodow(clock) <= 6 AND hour(clock) BETWEEN 7 AND 22)::INTEGER AS peak
    FROM {{clean_history}} LEFT JOIN {{site_zones}} USING (site_id)
    WHERE ts - previous_ts <= 3600 AND previous_value > 0 AND change > 0 AND change <= cutoff_invalid_value
), shares AS (
    SELECT site_id,
        avg(peak) FILTER (channel = 'elec_feed_in_tariff_1') AS peak_share_1,
        avg(peak) FILTER (channel = 'elec_feed_in_tariff_2') AS peak_share_2
    FROM movements GROUP BY ALL
)
SELECT *, peak_share_2 > peak_share_1 AS swapped FROM shares WHERE swapped IS NOT NULL
