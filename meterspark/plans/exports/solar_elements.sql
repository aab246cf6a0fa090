-- The elements of the valid solar documents; ts is null unless the time is usable.
SELECT site_id, file_id, line_no, json_exists(element, '$.value') AS has_value,
    if(isfinite(TRY_CAST(element ->> '$.value' AS DOUBLE)), TRY_CAST(element ->> '$.value' AS DOUBLE), NULL) AS value,
    if(regexp_full_match(element ->> '$.date', '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d')
        AND seconds BETWEEN 0 AND 4102358400, seconds, NULL) AS ts
FROM (
    SELECT *, epoch(try_strptime(element ->> '$.date', '%Y-%m-%d %H:%M:%S'))::BIGINT AS seconds
    FROM (
        SELECT site_id, file_id, unnest(elements) AS element, unnest(range(len(elements))) AS line_no
        FROM (
            SELECT *, json_extract(if(json_valid(content), content, '{}'), '$.energy.values[*]') AS elements
            FROM text_exports WHERE layout = 'solar_json'
        )
    )
)
