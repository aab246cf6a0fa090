"""Import settings: derive them from sensor names, validate them, and select the usable ones."""

from pyspark.sql import DataFrame

from meterspark.functions.text import ascii_lower
from meterspark.functions.units import (
    DEFAULT_CUTOFFS,
    default_cutoff,
    is_energy_unit,
    unit_matches_channel,
    unit_size,
)
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.schemas import CHANNEL_KEYS, SENSOR_KEYS, TABLE_SCHEMAS

NGRAM_LENGTH = 4


def key_by_sensor(sensors: DataFrame) -> DataFrame:
    """Return the settings with ``sensor_id`` renamed to ``metadata_id``, the join key of the statistics tables."""
    return sensors.select(*TABLE_SCHEMAS["sensors"]).withColumnRenamed(
        "sensor_id", "metadata_id"
    )


def mark_handled(sensors: DataFrame) -> DataFrame:
    """Add the ``shared`` and ``handled`` flags to the settings.

    A sensor is shared if several channels reference it. The import handles a settings row if its
    correction is positive and its sensor is not shared.
    """
    settings = key_by_sensor(sensors)
    shared_flags = aggregate_by(settings, SENSOR_KEYS, shared="count(*) > 1")
    return derive(
        settings.join(shared_flags, list(SENSOR_KEYS)),
        handled="coalesce(correction > 0, false) AND NOT shared",
    )


def handled_sensors(sensors: DataFrame) -> DataFrame:
    """Return the settings rows that the import processes, one per sensor."""
    return mark_handled(sensors).filter("handled").drop("handled", "shared")


def unhandled_settings(sensors: DataFrame) -> DataFrame:
    """Return the settings rows that the import skips, with the reason in ``issue``."""
    return (
        mark_handled(sensors)
        .filter("NOT handled")
        .selectExpr(
            *CHANNEL_KEYS,
            "metadata_id AS sensor_id",
            "if(shared, 'shared_sensor', 'bad_correction') AS issue",
        )
    )


def with_catalogue(settings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join the catalogue to add each sensor's ``statistic_id``, ``unit`` and a ``catalogued`` flag."""
    entries = catalogue.selectExpr(
        "site_id",
        "id AS metadata_id",
        "statistic_id",
        "unit_of_measurement AS unit",
        "true AS catalogued",
    )
    return derive(
        settings.join(entries, list(SENSOR_KEYS), "left"),
        catalogued="catalogued IS NOT NULL",
    )


def audit_settings(sensors: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Validate the settings and return one row per settings row and ``problem`` found."""
    has_valid_unit = unit_matches_channel("channel", "unit")
    has_custom_cutoffs = " OR ".join(
        f"{name} IS DISTINCT FROM {default_cutoff(name, 'unit')}"
        for name in DEFAULT_CUTOFFS
    )
    problems = {
        "bad_correction": "(correction > 0) IS NOT TRUE",
        "shared_sensor": "shared",
        "not_in_catalogue": "NOT catalogued",
        "wrong_unit": f"catalogued AND NOT {has_valid_unit}",
        "unusual_cutoffs": f"{has_valid_unit} AND ({has_custom_cutoffs})",
    }
    stack_args = ", ".join(
        f"'{problem}', {condition}" for problem, condition in problems.items()
    )
    return (
        with_catalogue(mark_handled(sensors), catalogue)
        .selectExpr(
            *CHANNEL_KEYS,
            f"stack({len(problems)}, {stack_args}) AS (problem, found)",
            "metadata_id AS sensor_id",
            "unit",
        )
        .filter("found")
        .drop("found")
    )


def _deduplicate_sensor_names(catalogue: DataFrame) -> DataFrame:
    """Return one row per site and name, with the lowest sensor id, that sensor's unit, and the sensor count."""
    return aggregate_by(
        catalogue.filter("statistic_id IS NOT NULL"),
        ["site_id", "statistic_id"],
        sensor_id="min(id)",
        unit="min_by(unit_of_measurement, id)",
        bearers="count(*)",
    )


def resolve_requests(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Look up each requested sensor by its exact name and derive the correction and cutoffs from its unit.

    Values given in the request override the derived ones. Requests whose ``status`` is not ``ok``
    get null settings.
    """
    target_size = unit_size("unit")
    source_size = unit_size("source_unit")
    validated = derive(
        lookup_join(
            requests,
            _deduplicate_sensor_names(catalogue),
            ["site_id", "statistic_id"],
            "left",
        ),
        status=f"""CASE
            WHEN sensor_id IS NULL THEN 'not_found'
            WHEN {target_size} IS NULL THEN 'unknown_target_unit'
            WHEN correction IS NOT NULL THEN 'ok'
            WHEN {source_size} IS NULL THEN 'unknown_source_unit'
            WHEN {is_energy_unit("unit")} != {is_energy_unit("source_unit")} THEN 'incompatible_units'
            ELSE 'ok'
        END""",
    )
    defaults = {"correction": f"{target_size} / {source_size}"}
    defaults |= {name: default_cutoff(name, "unit") for name in DEFAULT_CUTOFFS}
    return validated.selectExpr(
        "request_id",
        *CHANNEL_KEYS,
        "sensor_id",
        "unit",
        *(
            f"if(status = 'ok', coalesce({name}, {value}), NULL) AS {name}"
            for name, value in defaults.items()
        ),
        "status",
    )


def latest_settings(resolved_requests: DataFrame) -> DataFrame:
    """Build a settings table from the latest successful request for each site and channel."""
    columns = [name for name in TABLE_SCHEMAS["sensors"] if name not in CHANNEL_KEYS]
    return aggregate_by(
        resolved_requests.filter("status = 'ok'"),
        CHANNEL_KEYS,
        **{name: f"max_by({name}, request_id)" for name in columns},
    )


def _explode_ngrams(text: str, length: str) -> str:
    start_positions = f"sequence(1, greatest(char_length({text}) - {length} + 1, 1))"
    return f"explode(array_distinct(transform({start_positions}, start -> substring({text}, start, {length}))))"


def _match_substrings(searches: DataFrame, names: DataFrame) -> DataFrame:
    """Join each search term to the names at its site that contain it.

    Comparing every term with every name would be quadratic at a large site. A name can contain a
    term only if it contains all of the term's n-grams, so each term is joined to an inverted index
    of the names on its rarest n-gram.
    """
    searches = derive(
        searches, gram_length=f"least(char_length(search), {NGRAM_LENGTH})"
    )
    ngram_lengths = searches.select("site_id", "gram_length").distinct()
    ngram_index = lookup_join(
        derive(names, folded=ascii_lower("statistic_id")), ngram_lengths, ["site_id"]
    ).selectExpr("*", f"{_explode_ngrams('folded', 'gram_length')} AS gram")
    search_ngrams = lookup_join(
        searches.selectExpr(
            "site_id", "search", f"{_explode_ngrams('search', 'gram_length')} AS gram"
        ),
        aggregate_by(ngram_index, ["site_id", "gram"], frequency="count(*)"),
        ["site_id", "gram"],
        "left",
    )
    rarest_ngrams = aggregate_by(
        search_ngrams,
        ["site_id", "search"],
        gram="min(struct(coalesce(frequency, 0), gram)).gram",
    )
    return lookup_join(ngram_index, rarest_ngrams, ["site_id", "gram"]).filter(
        "contains(folded, search)"
    )


def suggest_sensors(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """For each request without an exact match, suggest the shortest catalogue name containing the requested one.

    The search ignores surrounding spaces and is case-insensitive for ASCII letters.
    """
    names = _deduplicate_sensor_names(catalogue)
    unmatched = lookup_join(
        requests, names, ["site_id", "statistic_id"], "left_anti"
    ).selectExpr(
        "request_id", "site_id", f"{ascii_lower('trim(statistic_id)')} AS search"
    )
    searches = unmatched.filter("search != ''").select("site_id", "search").distinct()
    suggestions = aggregate_by(
        _match_substrings(searches, names),
        ["site_id", "search"],
        candidates="sum(bearers)",
        best="min(struct(char_length(statistic_id), sensor_id, statistic_id, unit))",
    )
    return lookup_join(
        unmatched, suggestions, ["site_id", "search"], "left"
    ).selectExpr(
        "request_id",
        "site_id",
        "coalesce(candidates, 0) AS candidate_count",
        "best.sensor_id AS sensor_id",
        "best.statistic_id AS suggested_name",
        "best.unit AS unit",
    )
