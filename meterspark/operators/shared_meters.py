"""Group the sites that staged the history of the same physical meter.

A self-join on readings would be quadratic in the number of sites that share a common reading or a
widely copied file. Four exact optimizations prune the candidate pairs:

* Equivalent sites, whose shared readings are identical, are collapsed to one representative.
* Readings that occur at the same set of sites (a cohort) are processed together.
* A cohort with enough distinct values forms a clique, so its sites are counted rather than paired.
* A site's most frequent values are excluded from candidate generation (prefix filtering).
"""

from pyspark.sql import DataFrame

from meterspark.operators.cohorts import (
    EMPTY_COHORT,
    fingerprint,
    join_cohort_members,
    with_cohort,
)
from meterspark.operators.components import connected_components
from meterspark.operators.relational import derive, lookup_join, aggregate_by, union
from meterspark.operators.sizing import repartition_by_size
from meterspark.schemas import CHANNEL_KEYS
from meterspark.workspace import materialize

READING_KEYS = ("channel", "ts", "value")
# Up to this cohort size, pairing the sites is cheaper than checking the reading for each candidate pair.
SMALL_COHORT_SIZE = 32


def _find_shared_readings(readings: DataFrame) -> DataFrame:
    """Return each site's distinct positive readings that also occur at another site."""
    valid_readings = readings.filter("ts IS NOT NULL AND value > 0").select(
        "site_id", *READING_KEYS
    )
    window = f"OVER (PARTITION BY _lot, {', '.join(READING_KEYS)})"
    # Partition by a hash: Spark normalizes floating-point window keys, so it could not reuse a shuffle on the raw keys.
    partitioned = repartition_by_size(
        derive(valid_readings, _lot="hash(ts, value)"), ["_lot"], readings.count()
    )
    flagged = derive(
        partitioned, shared=f"min(site_id) {window} < max(site_id) {window}"
    )
    return flagged.filter("shared").select("site_id", *READING_KEYS).distinct()


def _find_equivalent_sites(shared_readings: DataFrame, min_values: int) -> DataFrame:
    """Map each site with enough shared values to ``twin_id``, the lowest site id with identical shared readings.

    Equivalent sites are linked to each other, and to the same other sites.
    """
    eligible = aggregate_by(
        shared_readings, CHANNEL_KEYS, values="count(DISTINCT value)"
    ).filter(f"values >= {min_values}")
    sites = aggregate_by(
        shared_readings, ["site_id"], shares=fingerprint(*READING_KEYS)
    ).join(eligible, "site_id", "left_semi")
    representatives = aggregate_by(
        sites, ["shares"], twin_id="min(site_id)", twin_count="count(*)"
    )
    return lookup_join(sites, representatives, ["shares"]).drop("shares")


def _top_n_per_group(
    df: DataFrame, keys: tuple[str, ...], order_by: str, n: int
) -> DataFrame:
    ranked = derive(
        df,
        _place=f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})",
    )
    return ranked.filter(f"_place <= {n}").drop("_place")


def _collect_link_evidence(shared_readings: DataFrame, min_values: int) -> DataFrame:
    """Return up to ``min_values`` distinct values per site, channel and cohort, as that many already prove a link."""
    values = (
        with_cohort(shared_readings, READING_KEYS, "site_id")
        .select(*CHANNEL_KEYS, "cohort", "value")
        .distinct()
    )
    return _top_n_per_group(values, (*CHANNEL_KEYS, "cohort"), "value", min_values)


def _assign_cliques(
    evidence: DataFrame, weights: DataFrame, min_values: int
) -> DataFrame:
    """Return each site's ``clique`` (its largest fully linked cohort), with the clique's size and lowest site id."""
    members = aggregate_by(
        evidence, [*CHANNEL_KEYS, "cohort"], values="count(*)"
    ).filter(f"values >= {min_values}")
    weighted_members = members.join(weights, "site_id")
    cliques = aggregate_by(
        weighted_members,
        ["channel", "cohort"],
        clique_size="sum(twin_count)",
        least_site="min(site_id)",
    )
    largest = aggregate_by(
        lookup_join(members, cliques, ["channel", "cohort"]),
        ["site_id"],
        largest="max(struct(clique_size, cohort AS clique, least_site))",
    )
    return largest.select("site_id", "largest.*")


def _find_cross_clique_links(
    evidence: DataFrame, cliques: DataFrame, min_values: int
) -> DataFrame:
    """Return each site's links to sites outside its clique.

    Linked sites still share a value after any ``min_values - 1`` are excluded, so candidate generation
    skips each site's most frequent values. The remaining values are counted per site pair, so a
    coincidental match costs one row. A pair is checked against the excluded values only if they could
    still bring it up to the threshold.
    """
    value_keys = [*CHANNEL_KEYS, "value"]
    pair_keys = [*CHANNEL_KEYS, "other_site_id"]
    frequencies = aggregate_by(
        evidence.filter(f"cohort.size > {SMALL_COHORT_SIZE}"),
        value_keys,
        holders="sum(cohort.size)",
    )
    frequent_values = materialize(
        _top_n_per_group(
            frequencies, CHANNEL_KEYS, "holders DESC, value", min_values - 1
        ),
        "popular-values",
    )
    rare_evidence = evidence.join(frequent_values, value_keys, "left_anti")
    # A site without a clique is matched against all cohort members. Use a non-null sentinel, as clique is a join key.
    probes = derive(
        rare_evidence.join(cliques, "site_id", "left"),
        clique=f"coalesce(clique, {EMPTY_COHORT})",
    )

    members = evidence.select("cohort", "site_id").distinct()
    non_clique_members = lookup_join(
        members, probes.select("cohort", "clique").distinct(), ["cohort"]
    ).join(
        members.withColumnRenamed("cohort", "clique"),
        ["clique", "site_id"],
        "left_anti",
    )
    matches = join_cohort_members(
        probes, non_clique_members, "site_id", ("cohort", "clique")
    )
    match_counts = aggregate_by(matches, pair_keys, values="count(DISTINCT value)")
    excluded_counts = frequent_values.groupBy(*CHANNEL_KEYS).count()
    viable_pairs = lookup_join(
        match_counts, excluded_counts, CHANNEL_KEYS, "left"
    ).filter(f"values + coalesce(count, 0) >= {min_values}")
    candidates = materialize(viable_pairs.drop("count"), "candidates")

    frequent_evidence = evidence.join(frequent_values, value_keys, "left_semi")
    frequent_matches = lookup_join(
        candidates.filter(f"values < {min_values}"), frequent_evidence, CHANNEL_KEYS
    ).join(
        members.withColumnRenamed("site_id", "other_site_id"),
        ["cohort", "other_site_id"],
        "left_semi",
    )
    pair_counts = union(
        [
            candidates,
            aggregate_by(
                frequent_matches,
                pair_keys,
                values="max(values) + count(DISTINCT value)",
            ),
        ]
    )
    return (
        pair_counts.filter(f"values >= {min_values}")
        .select("site_id", "other_site_id")
        .distinct()
    )


def _find_group_roots(links: DataFrame, cliques: DataFrame) -> DataFrame:
    """Map each non-root site to its ``root``, the lowest site id in its connected component."""
    all_links = union(
        [links, cliques.selectExpr("site_id", "least_site AS other_site_id")]
    )
    edges = all_links.selectExpr(
        "greatest(site_id, other_site_id) AS node",
        "least(site_id, other_site_id) AS parent",
    )
    return connected_components(edges.filter("node > parent").distinct()).toDF(
        "site_id", "root"
    )


def group_shared_meters(readings: DataFrame, min_values: int = 24) -> DataFrame:
    """Return one row per linked site, with its group's lowest site id and size, and its number of ``direct_links``.

    Two sites are linked if, in one channel, the readings that match on time and value have at
    least ``min_values`` distinct positive values. Groups are the connected components of these links.
    """
    shared_readings = materialize(_find_shared_readings(readings), "shared-holdings")
    equivalent_sites = materialize(
        _find_equivalent_sites(shared_readings, min_values), "twin-sites"
    )
    weights = equivalent_sites.filter("site_id = twin_id").select(
        "site_id", "twin_count"
    )
    evidence = materialize(
        _collect_link_evidence(
            lookup_join(shared_readings, weights, ["site_id"], "left_semi"), min_values
        ),
        "evidence",
    )
    cliques = materialize(_assign_cliques(evidence, weights, min_values), "cliques")
    links = materialize(
        _find_cross_clique_links(evidence, cliques, min_values), "site-links"
    )

    weighted_links = lookup_join(
        links, weights.toDF("other_site_id", "sites"), ["other_site_id"]
    )
    site_stats = weights
    for table in (
        cliques,
        aggregate_by(weighted_links, ["site_id"], further="sum(sites)"),
        _find_group_roots(links, cliques),
    ):
        site_stats = site_stats.join(table, "site_id", "left")
    linked = site_stats.selectExpr(
        "site_id AS twin_id",
        "twin_count AS sites",
        "coalesce(root, site_id) AS group_id",
        "coalesce(clique_size, twin_count) - 1 + coalesce(further, 0) AS direct_links",
    )
    with_group_size = lookup_join(
        linked,
        aggregate_by(linked, ["group_id"], group_size="sum(sites)"),
        ["group_id"],
    )
    grouped = lookup_join(
        equivalent_sites, with_group_size.filter("direct_links > 0"), ["twin_id"]
    )
    return grouped.select("site_id", "group_id", "group_size", "direct_links")
