WITH rows AS (SELECT * FROM {{csv_rows}} WHERE layout = 'inverter_csv'),
offsets AS (
    -- The offset of the day before applies unless the clocks have changed by this time.
    SELECT *, coalesce(time_zone, 'UTC') AS zone,
        epoch(timezone(zone, to_timestamp(ts - 86400)))::BIGINT - (ts - 86400) AS earlier,
        epoch(timezone(zone, to_timestamp(ts + 86400)))::BIGINT - (ts + 86400) AS later,
        epoch(timezone(zone, to_timestamp(ts - earlier))) != ts
            AND epoch(timezone(zone, to_timestamp(ts - later))) = ts AS changed
    FROM rows LEFT JOIN {{site_zones}} USING (site_id)
    WHERE NOT is_header
), interval_usage AS (
    SELECT site_id, 'elec_solar' AS channel, ts - if(changed, later, earlier) AS ts, file_id, line_no,
        numbers[list_position(header, 'Energy Produced (Wh)')] AS value
    FROM offsets
    WHERE offsets.ts - if(changed, later, earlier) BETWEEN 0 AND 4102358400
        AND site_id IN (SELECT site_id FROM rows WHERE list_contains(header, 'Energy Produced (Wh)'))
        AND site_id NOT IN (SELECT site_id FROM text_exports
            WHERE layout = 'inverter_csv' AND file_name NOT LIKE '%.csv')
)
SELECT * FROM {{accumulated_usage}}
