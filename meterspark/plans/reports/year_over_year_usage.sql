WITH months AS {{imported_months}}
SELECT m.site_id, m.channel, m.month_start, m.usage::DOUBLE AS usage, m.days_covered,
    p.usage::DOUBLE AS prior_usage, p.days_covered AS prior_days_covered,
    m.usage::DOUBLE / nullif(p.usage::DOUBLE, 0) AS ratio
FROM months m
LEFT JOIN months p
    ON p.site_id = m.site_id AND p.channel = m.channel AND p.month_start + INTERVAL 1 YEAR = m.month_start
