-- One row per timed CSV row and channel, with the value as written and whether its site is accepted.
WITH rows AS {{csv_rows}},
channels(layout, channel, value_column, label_column, label_pattern, flag_column, flag_pattern) AS (VALUES
    ('daily_csv', 'elec_feed_in_tariff_1', 'StandNormaal', '', '', '', ''),
    ('daily_csv', 'elec_feed_in_tariff_2', 'StandDal', '', '', '', ''),
    ('daily_csv', 'elec_feed_out_tariff_1', 'TerugleveringNormaal', '', '', '', ''),
    ('daily_csv', 'elec_feed_out_tariff_2', 'TerugleveringDal', '', '', '', ''),
    ('coop_csv', 'elec_feed_in_tariff_1', 'afname stand normaal', '', '', '', ''),
    ('coop_csv', 'elec_feed_in_tariff_2', 'afname stand dal', '', '', '', ''),
    ('coop_csv', 'elec_feed_out_tariff_1', 'invoeding stand normaal', '', '', '', ''),
    ('coop_csv', 'elec_feed_out_tariff_2', 'invoeding stand dal', '', '', '', ''),
    ('grid_csv', 'elec_feed_in_tariff_1', 'reading2', 'meternummer', '^E', '', ''),
    ('grid_csv', 'elec_feed_in_tariff_2', 'reading1', 'meternummer', '^E', '', ''),
    ('grid_csv', 'elec_feed_out_tariff_1', 'reading4', 'meternummer', '^E', '', ''),
    ('grid_csv', 'elec_feed_out_tariff_2', 'reading3', 'meternummer', '^E', '', ''),
    ('grid_csv', 'gas', 'reading1', 'meternummer', '^G', '', ''),
    ('interval_csv', 'elec_feed_in_tariff_1', 'Verbruik', 'Type', 'Elektriciteit', 'Piek', '(?i)true'),
    ('interval_csv', 'elec_feed_in_tariff_2', 'Verbruik', 'Type', 'Elektriciteit', 'Piek', '(?i)false'),
    ('interval_csv', 'gas', 'Verbruik', 'Type', 'Gas', '', ''),
    ('inverter_csv', 'elec_solar', 'Energy Produced (Wh)', '', '', '', ''),
    ('inverter_csv', 'elec_feed_in_tariff_1', 'Imported from Grid (Wh)', '', '', '', ''),
    ('inverter_csv', 'elec_feed_out_tariff_1', 'Exported to Grid (Wh)', '', '', '', ''),
    ('custom_csv', 'elec_feed_in_tariff_1', 'Reading', 'Register', '^power', '', ''),
    ('custom_csv', 'water', 'Reading', 'Register', 'water', '', '')
), sources AS (
    SELECT site_id, layout, flatten(list(header)) AS known FROM rows WHERE is_header GROUP BY ALL
), naming AS (
    SELECT site_id, layout, bool_and(ends_with(file_name, '.csv')) AS accepted FROM text_exports GROUP BY ALL
)
SELECT site_id, layout, channel, ts, file_id, file_name, line_no, accepted,
    numbers[list_position(header, value_column)] AS value,
    numbers[list_position(header, 'Factor')] AS factor, fields[list_position(header, 'Status')] AS status
FROM rows JOIN channels USING (layout) JOIN sources USING (site_id, layout) JOIN naming USING (site_id, layout)
WHERE NOT is_header AND ts BETWEEN 0 AND 4102358400 AND list_contains(known, value_column)
    AND regexp_matches(coalesce(fields[list_position(header, label_column)], ''), label_pattern)
    AND regexp_matches(coalesce(fields[list_position(header, flag_column)], ''), flag_pattern)
