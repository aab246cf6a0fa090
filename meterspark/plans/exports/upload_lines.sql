-- The non-empty lines of all text uploads, numbered among all lines.
SELECT * FROM (
    SELECT file_id, site_id, layout, file_name, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no
    FROM (
        SELECT *, string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$') AS lines FROM text_exports
    )
) WHERE line != ''
