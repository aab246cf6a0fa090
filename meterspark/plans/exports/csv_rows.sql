-- The header and the data rows of each CSV export, with cells and numbers by column name, and the time.
WITH layouts(layout, separator, skip_top, skip_bottom, time_columns, time_shape, time_format) AS (VALUES
    ('daily_csv', ';', 0, 0, ['OpnameDatum'], '\d{4}-\d\d?-\d\d?', '%Y-%m-%d'),
    ('coop_csv', ';', 0, 0, ['datum'], '\d\d?-\d\d?-\d{4}', '%d-%m-%Y'),
    ('grid_csv', ',', 0, 0, ['meterreadingdate'], '\d\d?-\d\d?-\d{4}', '%d-%m-%Y'),
    ('interval_csv', ',', 0, 0, ['Datum'], '\d{4}-\d\d?-\d\d?T\d\d?:\d\d:\d\d(Z|[+-]\d\d:?\d\d)', 'with offset'),
    ('inverter_csv', ',', 0, 1, ['Date/Time'], '\d\d?/\d\d?/\d{4} \d\d?:\d\d', '%m/%d/%Y %H:%M'),
    ('custom_csv', ';', 2, 1, ['Day', 'Clock'], '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d', '%d.%m.%Y %H:%M')
), split AS (
    SELECT *, [
        if(starts_with(field, '"'), replace(regexp_replace(field, '^"|"$', '', 'g'), '""', '"'), field)
        FOR field IN if(separator = ';',
            regexp_extract_all(';' || line, ';("(?:[^"]|"")*"?|[^;]*)', 1),
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1))
    ] AS fields
    FROM {{upload_lines}} JOIN layouts USING (layout)
    WHERE line_no > skip_top
), headed AS (
    SELECT *, first(fields) OVER w AS header, row_number() OVER w = 1 AS is_header
    FROM split WINDOW w AS (PARTITION BY file_id ORDER BY line_no)
    QUALIFY is_header OR row_number() OVER (PARTITION BY file_id ORDER BY line_no DESC) > skip_bottom
), picked AS (
    SELECT *, list_has_all(header, time_columns) AS has_time_columns,
        [coalesce(fields[list_position(header, name)], '') FOR name IN time_columns] AS time_cells,
        array_to_string(time_cells, ' ') AS time_text,
        [trim(CASE layout
            WHEN 'inverter_csv' THEN replace(field, ',', '')
            WHEN 'custom_csv' THEN translate(field, ',.', '.,')
            ELSE field
        END) FOR field IN fields] AS pointed
    FROM headed
)
SELECT file_id, site_id, layout, file_name, line_no, line, header, is_header, has_time_columns, fields, time_cells,
    [if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(text AS DOUBLE)),
        TRY_CAST(text AS DOUBLE), NULL) FOR text IN pointed] AS numbers,
    CASE WHEN regexp_full_match(time_text, time_shape) THEN CASE time_format
        WHEN '%Y-%m-%d' THEN epoch(try_strptime(time_text, '%Y-%m-%d'))
        WHEN '%d-%m-%Y' THEN epoch(try_strptime(time_text, '%d-%m-%Y'))
        WHEN '%m/%d/%Y %H:%M' THEN epoch(try_strptime(time_text, '%m/%d/%Y %H:%M'))
        WHEN '%d.%m.%Y %H:%M' THEN epoch(try_strptime(time_text, '%d.%m.%Y %H:%M'))
        ELSE epoch(try_strptime(replace(time_text, 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z'))
    END END::BIGINT AS ts
FROM picked
