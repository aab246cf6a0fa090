WITH history AS {{clean_history}},
months AS (
    SELECT site_id, channel, min(ts) AS first_ts, unnest(generate_series(
        date_trunc('month', make_timestamp(min(ts) * 1000000))::TIMESTAMP,
        make_timestamp(max(ts) * 1000000), INTERVAL 1 MONTH)) AS month_start
    FROM history GROUP BY site_id, channel
), midnights AS (
    SELECT *, epoch(month_start)::BIGINT AS midnight FROM months WHERE epoch(month_start) >= first_ts
)
SELECT m.site_id, m.channel, month_start::DATE AS month_start, h.ts AS reading_ts, h.value,
    midnight - h.ts AS age_seconds
FROM midnights m ASOF JOIN history h ON h.site_id = m.site_id AND h.channel = m.channel AND m.midnight >= h.ts
