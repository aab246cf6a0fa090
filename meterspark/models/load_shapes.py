"""Cluster daily grid consumption into four typical load shapes with k-means.

Clusters are initialised by each day's peak six-hour block: night, morning, afternoon or evening.
That makes the result deterministic and never worse than the initial grouping. MLlib's k-means does not
accept a custom initialisation, so the assignment and update steps run here as one aggregation per iteration.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterspark.operators.relational import derive, aggregate_by
from meterspark.operators.usage import complete_days

HOURS = range(24)

Centroids = dict[int, list[float]]


def compute_daily_shapes(loads: DataFrame) -> DataFrame:
    """Compute ``total_kwh`` and ``shape`` (each hour's share of it) per site and complete UTC day with positive load."""
    return (
        complete_days(loads, ("site_id",), "load", 6)
        .filter("day_total > 0")
        .selectExpr(
            "site_id",
            "usage_date",
            "day_total AS total_kwh",
            "transform(by_hour, load -> load / day_total) AS shape",
        )
    )


def _argmin_expr(scores: dict[int, str]) -> str:
    """Build a SQL expression for the cluster with the lowest score. Ties go to the lowest cluster id."""
    structs = ", ".join(
        f"struct({score} AS score, {cluster} AS cluster)"
        for cluster, score in scores.items()
    )
    return f"array_min(array({structs})).cluster"


def _peak_block_expr() -> str:
    block_shares = (
        " + ".join(f"shape[{hour}]" for hour in HOURS[start : start + 6])
        for start in HOURS[::6]
    )
    return _argmin_expr(
        {cluster: f"-round({share}, 12)" for cluster, share in enumerate(block_shares)}
    )


def _nearest_centroid_expr(centroids: Centroids) -> str:
    """Build a SQL expression for the cluster with the nearest centroid.

    The score is half the squared distance, omitting the term that is the same for all clusters.
    """
    return _argmin_expr(
        {
            cluster: " - ".join(
                [
                    f"{sum(x * x for x in centroid) / 2!r}D",
                    *(f"shape[{h}] * {centroid[h]!r}D" for h in HOURS),
                ]
            )
            for cluster, centroid in centroids.items()
        }
    )


@dataclass(frozen=True)
class ShapeClusters:
    """A fitted clustering: the SQL expression that assigns shapes to clusters, and the resulting centroids."""

    assignment: str
    means: Centroids

    def assign(self, shapes: DataFrame) -> DataFrame:
        """Add each shape's ``cluster_id`` and its Euclidean ``distance`` from that cluster's centroid."""
        when_clauses = " ".join(
            f"WHEN {cluster} THEN array({', '.join(f'{x!r}D' for x in centroid)})"
            for cluster, centroid in self.means.items()
        )
        centroid_expr = (
            f"CASE cluster_id {when_clauses} END" if when_clauses else "shape"
        )
        squared_diffs = (
            f"zip_with(shape, {centroid_expr}, (share, mean) -> pow(share - mean, 2))"
        )
        assigned = derive(shapes, cluster_id=self.assignment)
        return derive(
            assigned,
            distance=f"sqrt(aggregate({squared_diffs}, 0D, (so_far, square) -> so_far + square))",
        )


def fit_clusters(shapes: DataFrame, tolerance: float = 0.01) -> ShapeClusters:
    """Run k-means until the fraction of shapes that would be reassigned is at most ``tolerance``."""

    def run_iteration(
        assignment: str, previous_assignment: str
    ) -> tuple[ShapeClusters, bool]:
        cluster_stats = aggregate_by(
            derive(shapes, cluster_id=assignment, before=previous_assignment),
            ["cluster_id"],
            size="count(*)",
            moved="count_if(cluster_id != before)",
            mean=f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)})",
        ).collect()
        converged = sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        )
        return (
            ShapeClusters(
                assignment, {row.cluster_id: row.mean for row in sorted(cluster_stats)}
            ),
            converged,
        )

    current, _ = run_iteration(_peak_block_expr(), "0")
    while current.means:
        updated, converged = run_iteration(
            _nearest_centroid_expr(current.means), current.assignment
        )
        if converged:
            break
        current = updated
    return current
