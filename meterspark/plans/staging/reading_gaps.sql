SELECT site_id, channel, resolution, ts - step AS from_ts, ts AS to_ts, usual_step,
    round(step / usual_step)::BIGINT - 1 AS missing,
    round(value::VARCHAR::DECIMAL(37, 15) - previous_value::VARCHAR::DECIMAL(37, 15), 3)::DOUBLE AS value_change
FROM {{staged_steps}}
WHERE step > 1.5 * usual_step
