"""Classify what a sensor measures from its daily usage pattern, using regularized discriminant analysis.

The features are independent of the sensor's unit and time zone. The classifier needs only their
first and second moments per class. These are aggregated once for each of ten folds of sites, so
out-of-fold models, which have seen none of a site's labels, need no extra pass over the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterspark.functions.times import hour_of_day
from meterspark.operators.relational import derive, create_small_df, aggregate_by
from meterspark.operators.settings import key_by_sensor
from meterspark.operators.usage import FROM_GRID, TO_GRID, hourly_usage
from meterspark.schemas import SENSOR_KEYS

KIND_CONDITIONS = {
    "grid_in": FROM_GRID,
    "grid_out": TO_GRID,
    "solar": "channel = 'elec_solar'",
    "gas": "channel = 'gas'",
    "water": "channel = 'water'",
}
NUM_FOLDS = 10
MIN_USAGE_COUNT = 24

# Each class covariance is shrunk towards the pooled covariance, which is weighted as POOLED_WEIGHT sensors.
# RIDGE is the fraction of each feature's overall variance added to the diagonal.
POOLED_WEIGHT = 30
RIDGE = 0.02

MODEL_SCHEMA = (
    "fold int, kind string, centre array<double>, precision array<double>, bias double"
)


def _fourier_amplitude(column: str, cycles: int) -> str:
    """Build a SQL aggregate for the normalised Fourier amplitude of an hour-of-day column at ``cycles`` per day."""
    angle = f"hour * {cycles} * pi() / 12"
    return f"hypot(sum({column} * cos({angle})), sum({column} * sin({angle}))) / sum({column})"


def extract_usage_features(hourly: DataFrame) -> DataFrame:
    """Compute ``features`` and the site's ``fold`` for each sensor with at least ``MIN_USAGE_COUNT`` positive usages."""
    usage = hourly_usage(hourly).where("usage >= 0")
    hourly_stats = aggregate_by(
        derive(usage, hour=hour_of_day("start_ts"), size="ln(usage)"),
        [*SENSOR_KEYS, "hour"],
        active="count(size)",
        activity="count(size) / count(*)",
        level="coalesce(exp(avg(size)), 0) * count(size) / count(*)",
        tiny="count_if(usage = 0.001D)",
        scatter="coalesce(var_pop(size), 0) * count(size)",
        **{f"power_{power}": f"sum(pow(size, {power}))" for power in (1, 2, 3)},
    )
    pattern_features = {
        **{
            f"level_wave_{cycles}": _fourier_amplitude("level", cycles)
            for cycles in (1, 2, 3, 4)
        },
        **{
            f"activity_wave_{cycles}": _fourier_amplitude("activity", cycles)
            for cycles in (1, 2, 3)
        },
        "hours_ever": "count_if(active > 0) / 24",
        "hours_always": "count_if(activity >= 0.97D) / 24",
        "mean_activity": "sum(activity) / 24",
        "most_activity": "max(activity)",
        "usual_activity": "sum(activity * activity) / sum(activity)",
        "fickleness": "sum(activity * (1 - activity)) / 24",
        "hour_scatter": "sqrt(sum(scatter) / greatest(sum(active) - count_if(active > 0), 1))",
        "tiny_share": "sum(tiny) / sum(active)",
    }
    moments = {
        f"moment_{power}": f"sum(power_{power}) / sum(active)" for power in (1, 2, 3)
    }
    sensor_stats = aggregate_by(
        hourly_stats.where("active > 0"),
        SENSOR_KEYS,
        usages="sum(active)",
        **pattern_features,
        **moments,
    )
    with_stddev = derive(
        sensor_stats.where(f"usages >= {MIN_USAGE_COUNT}"),
        spread="sqrt(greatest(moment_2 - pow(moment_1, 2), 0))",
    )
    skewness = "(moment_3 - 3 * moment_1 * moment_2 + 2 * pow(moment_1, 3)) / pow(greatest(spread, 0.01D), 3)"
    regularity = "hours_always / hours_ever"
    features = [
        *pattern_features,
        "spread",
        f"tanh({skewness})",
        regularity,
        f"level_wave_1 * {regularity}",
        "level_wave_1 * spread",
    ]
    return with_stddev.selectExpr(
        *SENSOR_KEYS,
        f"int(pmod(xxhash64(site_id), {NUM_FOLDS})) AS fold",
        f"array({', '.join(features)}) AS features",
    )


def with_labels(features: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``label``, which is null unless the sensor has exactly one settings row and its channel is of a known kind."""
    label_expr = f"CASE {' '.join(f'WHEN {condition} THEN {kind!r}' for kind, condition in KIND_CONDITIONS.items())} END"
    labels = aggregate_by(
        key_by_sensor(sensors),
        SENSOR_KEYS,
        label=f"if(count(*) = 1, max({label_expr}), NULL)",
    )
    return features.join(labels, list(SENSOR_KEYS), "left")


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        design_matrix = np.c_[np.ones(len(batch)), _to_feature_matrix(batch)]
        groups = (
            batch.select(["fold", "label"])
            .to_pandas()
            .groupby(["fold", "label"])
            .indices
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "fold": int(fold),
                    "label": label,
                    "moments": (
                        design_matrix[indices].T @ design_matrix[indices]
                    ).ravel(),
                }
                for (fold, label), indices in groups.items()
            ]
        )


def _fit_discriminants(
    moments: dict[str, np.ndarray],
) -> Iterator[tuple[str, list[float], list[float], float]]:
    """Yield each class's mean, precision matrix and bias, given its moment matrix (count, sums and cross-products)."""

    def compute_scatter(matrix: np.ndarray) -> np.ndarray:
        return matrix[1:, 1:] - np.outer(matrix[0, 1:], matrix[0, 1:]) / matrix[0, 0]

    total_moments = sum(moments.values())
    pooled_covariance = (
        sum(map(compute_scatter, moments.values())) / total_moments[0, 0]
    )
    ridge = np.diag(
        RIDGE * np.diag(compute_scatter(total_moments)) / total_moments[0, 0] + 1e-6
    )
    for kind, matrix in moments.items():
        count = matrix[0, 0]
        covariance = (compute_scatter(matrix) + POOLED_WEIGHT * pooled_covariance) / (
            count + POOLED_WEIGHT
        ) + ridge
        bias = np.log(count) - np.linalg.slogdet(covariance)[1] / 2
        yield kind, (matrix[0, 1:] / count).tolist(), np.linalg.inv(
            covariance
        ).ravel().tolist(), float(bias)


def fit_classifier(labelled: DataFrame) -> DataFrame:
    """Fit one discriminant per fold and class, trained on the other folds. The model has at most 50 rows."""
    partial_moments = labelled.where("label IS NOT NULL").mapInArrow(
        _compute_batch_moments, "fold bigint, label string, moments array<double>"
    )
    element_sums = aggregate_by(
        partial_moments.selectExpr("fold", "label", "posexplode(moments)"),
        ["fold", "label", "pos"],
        cell="sum(col)",
    )
    groups = aggregate_by(
        element_sums,
        ["fold", "label"],
        moments="sort_array(collect_list(struct(pos, cell))).cell",
    ).collect()
    model_rows = []
    for fold in range(NUM_FOLDS):
        moments: dict[str, np.ndarray] = {}
        for group in sorted(group for group in groups if group.fold != fold):
            dim = round(len(group.moments) ** 0.5)
            moments[group.label] = moments.get(group.label, 0) + np.reshape(
                group.moments, (dim, dim)
            )
        model_rows += (
            [(fold, *discriminant) for discriminant in _fit_discriminants(moments)]
            if moments
            else []
        )
    return create_small_df(labelled.sparkSession, model_rows, MODEL_SCHEMA)


def classify(labelled: DataFrame, model: DataFrame) -> DataFrame:
    """Return each sensor's ``label`` and ``predicted`` kind.

    Folds with no training data fall back to the most common kind, listed first in ``KIND_CONDITIONS``.
    """
    discriminants = sorted(tuple(row) for row in model.collect())
    fallback = next(iter(KIND_CONDITIONS))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _to_feature_matrix(batch)
            folds = batch["fold"].to_numpy()
            best_scores = np.full(len(batch), -np.inf)
            predicted = np.full(len(batch), fallback, object)
            for fold, kind, mean, precision, bias in discriminants:
                indices = np.flatnonzero(folds == fold)
                centred = features[indices] - mean
                scores = (
                    bias
                    - (centred @ np.reshape(precision, (len(mean), -1)) * centred).sum(
                        axis=1
                    )
                    / 2
                )
                predicted[indices[scores > best_scores[indices]]] = kind
                best_scores[indices] = np.maximum(best_scores[indices], scores)
            yield batch.select([*SENSOR_KEYS, "label"]).append_column(
                "predicted", pa.array(predicted, pa.string())
            )

    return labelled.mapInArrow(
        predict, "site_id bigint, metadata_id bigint, label string, predicted string"
    )


def accuracy_by_kind(predictions: DataFrame) -> DataFrame:
    """Compute the sensor count and prediction accuracy per label."""
    return aggregate_by(
        predictions.where("label IS NOT NULL"),
        ["label"],
        sensor_count="count(*)",
        accuracy="avg(int(predicted = label))",
    )
