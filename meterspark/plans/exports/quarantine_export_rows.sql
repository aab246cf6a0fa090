SELECT file_id, line_no, site_id, layout,
    CASE
        WHEN list_contains(time_cells, '') THEN 'missing_time'
        WHEN ts IS NULL THEN 'invalid_time'
        WHEN ts NOT BETWEEN 0 AND 4102358400 THEN 'out_of_range'
        WHEN len([
            i FOR i IN range(1, len(header) + 1)
            IF trim(fields[i]) != '' AND numbers[i] IS NULL AND regexp_full_match(header[i], CASE layout
                WHEN 'daily_csv' THEN '(Stand|Teruglevering)(Normaal|Dal)'
                WHEN 'coop_csv' THEN '(afname|invoeding) stand (normaal|dal)'
                WHEN 'grid_csv' THEN 'reading[1-4]'
                WHEN 'interval_csv' THEN 'Verbruik'
                WHEN 'inverter_csv' THEN '(Energy Produced|Imported from Grid|Exported to Grid) [(]Wh[)]'
                WHEN 'custom_csv' THEN 'Reading'
            END)
        ]) > 0 THEN 'bad_number'
    END AS reason,
    line
FROM {{csv_rows}}
WHERE has_time_columns AND NOT is_header AND reason IS NOT NULL
