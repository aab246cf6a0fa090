-- The known units, in watt-hours or litres.
SELECT unit, size::DOUBLE AS size, is_energy
FROM (VALUES ('Wh', 1, true), ('kWh', 1000, true), ('MWh', 1000000, true), ('L', 1, false), ('m³', 1000, false))
    AS units(unit, size, is_energy)
