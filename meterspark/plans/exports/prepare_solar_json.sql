WITH elements AS {{solar_elements}},
interval_usage AS (
    SELECT *, 'elec_solar' AS channel FROM elements
    WHERE ts IS NOT NULL AND site_id IN (SELECT site_id FROM elements WHERE has_value)
        AND site_id NOT IN (SELECT site_id FROM text_exports
            WHERE layout = 'solar_json' AND file_name NOT LIKE '%.json')
)
SELECT * FROM {{accumulated_usage}}
