WITH interval_usage AS (
    SELECT * REPLACE (if(isodow(clock) <= 6 AND hour(clock) BETWEEN 7 AND 22,
        channel, replace(channel, '1', '2')) AS channel)
    FROM (SELECT *, make_timestamp(ts * 1000000) AS clock FROM {{csv_readings}})
    WHERE accepted AND layout = 'inverter_csv'
)
SELECT * FROM {{accumulated_usage}}
