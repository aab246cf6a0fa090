"""Model daily solar yield as a site factor (roof size) times a district-day factor (weather).

On a log scale this is a least-squares fit with two-way fixed effects, one per site and one per day.
The site effects are eliminated within each shard, leaving normal equations in the day effects only.
The number of equations depends on the number of days rather than sites, so a district of any size
is solved exactly, without iterating over its rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.operators.relational import derive, lookup_join, aggregate_by

SITES_PER_SHARD = 2000
DISTRICT_DAY_KEYS = ("district", "day")


def _build_normal_equations(rows: pa.Table) -> pa.Table:
    """Build one shard's contribution to the normal equations: a ``weight`` per day pair and each day's right-hand side."""
    _, site_idx = np.unique(rows["site_id"].to_numpy(), return_inverse=True)
    days, day_idx = np.unique(rows["day"].to_numpy(), return_inverse=True)
    log_yields = rows["log_yield"].to_numpy()
    days_per_site = np.bincount(site_idx)
    incidence = np.zeros((len(days_per_site), len(days)))
    incidence[site_idx, day_idx] = 1
    weights = np.diag(np.bincount(day_idx)) - incidence.T @ (
        incidence / days_per_site[:, None]
    )
    rhs = np.bincount(
        day_idx,
        log_yields - (np.bincount(site_idx, log_yields) / days_per_site)[site_idx],
    )
    row_idx, col_idx = np.nonzero((weights != 0) | np.eye(len(days), dtype=bool))
    return pa.table(
        {
            "district": pa.repeat(rows["district"][0], len(row_idx)),
            "day": days[row_idx],
            "other_day": days[col_idx],
            "weight": weights[row_idx, col_idx],
            "surplus": np.where(row_idx == col_idx, rhs[row_idx], 0.0),
        }
    )


def _solve_day_factors(equations: pa.Table) -> pa.Table:
    """Solve for a district's day effects with the preconditioned conjugate gradient method.

    The system is singular but consistent, and every solution fits equally well.
    """
    days, row_idx = np.unique(equations["day"].to_numpy(), return_inverse=True)
    col_idx = np.searchsorted(days, equations["other_day"].to_numpy())
    weights = equations["weight"].to_numpy()
    preconditioner = np.maximum(
        np.bincount(row_idx, weights * (row_idx == col_idx)), 0.5
    )
    residual = np.bincount(row_idx, equations["surplus"].to_numpy())
    effects = np.zeros(len(days))
    direction = residual / preconditioner
    rho = residual @ direction
    for _ in range(20 * len(days)):
        if np.abs(residual / preconditioner).max() < 1e-13:
            break
        matvec = np.bincount(row_idx, weights * direction[col_idx])
        step_size = rho / (direction @ matvec)
        effects += step_size * direction
        residual -= step_size * matvec
        rho, previous_rho = residual @ (residual / preconditioner), rho
        direction = residual / preconditioner + rho / previous_rho * direction
    else:
        raise ArithmeticError(
            f"The day effects of district {equations['district'][0]} did not converge"
        )
    return pa.table(
        {
            "district": pa.repeat(equations["district"][0], len(days)),
            "day": days,
            "day_effect": effects,
        }
    )


def fit_expected_yields(
    yields: DataFrame, sites_per_shard: int = SITES_PER_SHARD
) -> DataFrame:
    """Add the fitted ``expected`` yield and the ``performance`` ratio to positive ``actual`` yields per site and date."""
    log_yields = derive(yields, day="unix_date(usage_date)", log_yield="ln(actual)")
    # A day with a single site is fitted perfectly by its day effect, so it carries no information about the site effect.
    multi_site_days = aggregate_by(
        log_yields, DISTRICT_DAY_KEYS, sites="count(*)"
    ).filter("sites > 1")
    shard_counts = aggregate_by(
        log_yields,
        ["district"],
        shards=f"ceil(count(DISTINCT site_id) / {sites_per_shard})",
    )
    sharded = derive(
        lookup_join(
            log_yields,
            multi_site_days.join(shard_counts, "district"),
            DISTRICT_DAY_KEYS,
        ),
        shard="pmod(xxhash64(site_id), shards)",
    )
    shard_equations = (
        sharded.select(*DISTRICT_DAY_KEYS, "shard", "site_id", "log_yield")
        .groupBy("district", "shard")
        .applyInArrow(
            _build_normal_equations,
            "district string, day int, other_day int, weight double, surplus double",
        )
    )
    equations = aggregate_by(
        shard_equations,
        [*DISTRICT_DAY_KEYS, "other_day"],
        weight="sum(weight)",
        surplus="sum(surplus)",
    )
    day_effects = equations.groupBy("district").applyInArrow(
        _solve_day_factors, "district string, day int, day_effect double"
    )

    site_effect = "avg(log_yield - day_effect) OVER (PARTITION BY site_id)"
    fitted = derive(
        lookup_join(log_yields, day_effects, DISTRICT_DAY_KEYS, "left"),
        expected=f"coalesce(exp({site_effect} + day_effect), actual)",
    )
    return fitted.selectExpr(
        *yields.columns, "expected", "actual / expected AS performance"
    )
