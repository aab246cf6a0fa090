WITH judged AS (
    SELECT s.*, m.id, m.unit_of_measurement AS unit, u.size,
        count(*) OVER (PARTITION BY s.site_id, sensor_id) AS namings
    FROM sensors s
    LEFT JOIN stats_meta m ON m.site_id = s.site_id AND m.id = s.sensor_id
    LEFT JOIN {{unit_sizes}} u ON u.unit = m.unit_of_measurement AND u.is_energy = starts_with(channel, 'elec_')
)
SELECT * FROM (
    SELECT site_id, channel, unnest([
        if(correction > 0, NULL, 'bad_correction'),
        if(namings > 1, 'shared_sensor', NULL),
        if(id IS NULL, 'not_in_catalogue', NULL),
        if(id IS NOT NULL AND size IS NULL, 'wrong_unit', NULL),
        if(cutoff_new_meter != 25000 / size OR cutoff_invalid_value != 1000000 / size, 'unusual_cutoffs', NULL)
    ]) AS problem, sensor_id, unit
    FROM judged
) WHERE problem IS NOT NULL
