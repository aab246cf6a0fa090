"""Energy and volume units, and the import settings derived from them."""

from meterspark.functions.text import map_values_to_expressions, string_literals

# Conversion factors to watt-hours and litres.
ENERGY_UNITS = {"Wh": 1, "kWh": 1000, "MWh": 1000000}
VOLUME_UNITS = {"L": 1, "m³": 1000}

# Default cutoffs in watt-hours or litres. A new meter starts below the first; the second is
# the maximum plausible delta between two readings.
DEFAULT_CUTOFFS = {"cutoff_new_meter": 25000, "cutoff_invalid_value": 1000000}


def unit_size(unit: str) -> str:
    """Return a unit's conversion factor to watt-hours or litres; null unless the name matches exactly."""
    return map_values_to_expressions(
        unit, {name: f"{size}D" for name, size in (ENERGY_UNITS | VOLUME_UNITS).items()}
    )


def is_energy_unit(unit: str) -> str:
    """Check whether a unit measures energy."""
    return f"({unit} IN ({string_literals(ENERGY_UNITS)}))"


def unit_matches_channel(channel: str, unit: str) -> str:
    """Check whether a unit is valid for a channel: energy for electricity, volume for all others."""
    is_volume = f"{unit} IN ({string_literals(VOLUME_UNITS)})"
    return f"coalesce(if(startswith({channel}, 'elec_'), {is_energy_unit(unit)}, {is_volume}), false)"


def default_cutoff(name: str, unit: str) -> str:
    """Return the named default cutoff, converted to a sensor's unit."""
    return f"({DEFAULT_CUTOFFS[name]}D / {unit_size(unit)})"


def to_billing_unit(amount: str, unit: str) -> str:
    """Convert an amount with 3 decimal places to kWh or cubic metres, with up to 6 decimal places."""
    return f"(rint({amount} * 1e3) * {unit_size(unit)} / 1e6)"
