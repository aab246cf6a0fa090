"""Train a document quality classifier on labeled documents and score the rest.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over text statistics.
Each partition computes partial sums of the normal equations of a ridge regression on those features, and
isotonic calibration converts the ridge score to a probability. All labeled rows are used, and only
fixed-size aggregates are collected to the driver.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.batches import matrix_to_list_array
from meterspark.llm.text_statistics import STATISTIC_NAMES, text_statistics
from meterspark.operators.relational import aggregate_by
from meterspark.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

# Bin width for calibrating ridge scores, which are clipped to [-1, 2].
SCORE_STEP = 0.002
# Lower bound on the standard deviation used for scaling, so near-constant statistics are not over-amplified.
MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Kernel ridge hyperparameters. ``bandwidth`` is in units of the typical distance between two texts."""

    features: int = 256
    bandwidth: float = 1.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to random Fourier features that approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, config: KernelRidgeConfig) -> "FourierMap":
        """Sample random frequencies and phases for statistics with the given standard deviations."""
        rng = np.random.default_rng(config.seed)
        length_scales = stddevs * config.bandwidth * np.sqrt(2 * len(stddevs))
        frequencies = (
            rng.normal(size=(len(stddevs), config.features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, config.features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: ridge ``weights``, and calibrated probabilities (``chances``) of label 1 at the scores in ``knots``."""

    features: FourierMap
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to every row, computed only from its full ``text``. Requires no shuffle.

        A null text is treated as empty, identical texts get the same score, and empty input gives an empty result.
        An existing ``score`` column is replaced, and all other columns pass through.
        """

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(text_statistics(texts)) @ self.weights,
                    self.knots,
                    self.chances,
                )
            )

        return docs.withColumn("score", predict_probability("text"))


def isotonic_fit(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``totals / counts``, using the pool adjacent violators algorithm."""
    pools: list[tuple[float, float, int]] = []
    for total, count in zip(totals.tolist(), counts.tolist()):
        width = 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            total, count, width = (
                current + previous
                for current, previous in zip((total, count, width), pools.pop())
            )
        pools.append((total, count, width))
    return np.repeat(
        [total / count for total, count, _ in pools], [width for _, _, width in pools]
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join text statistics to labels. Statistics are computed before the join to avoid shuffling the text."""

    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(text_statistics(texts))

    mean_labels = aggregate_by(
        labels.filter("quality IN (0, 1)"), ["doc_id"], label="avg(quality)"
    )
    return (
        docs.select("doc_id", compute_statistics("text").alias("statistics"))
        .join(mean_labels, "doc_id")
        .drop("doc_id")
    )


def _build_design_matrix(
    batch: pa.RecordBatch, feature_map: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    return (
        feature_map(batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)),
        batch["label"].to_numpy(),
    )


def _aggregate_elementwise(df: DataFrame, column: str, agg_func: str) -> np.ndarray:
    """Aggregate a column of equal-length arrays element-wise."""
    aggregated = aggregate_by(
        df.selectExpr(f"posexplode({column})"), ["pos"], value=f"{agg_func}(col)"
    )
    return aggregated.toArrow().sort_by("pos")["value"].to_numpy()


def _normal_equations(
    examples: DataFrame, feature_map: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    num_features = len(feature_map.phases) + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for batch in batches:
            design, labels = _build_design_matrix(batch, feature_map)
            sums += design.T @ np.column_stack([design, labels])
        yield pa.record_batch({"sums": matrix_to_list_array(sums.reshape(1, -1))})

    sums = _aggregate_elementwise(
        examples.mapInArrow(compute_partial_sums, "sums array<double>"), "sums", "sum"
    ).reshape(num_features, -1)
    return sums[:, :-1], sums[:, -1]


def _calibrate(
    examples: DataFrame,
    feature_map: FourierMap,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the leave-one-out ridge scores."""

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design, labels = _build_design_matrix(batch, feature_map)
            leverage = (design @ gram_inverse * design).sum(axis=1)
            scores = np.clip(
                (design @ weights - leverage * labels) / (1 - leverage), -1, 2
            )
            yield pa.record_batch(
                {
                    "step": np.round(scores / SCORE_STEP).astype(np.int32),
                    "label": labels,
                }
            )

    scored = examples.mapInArrow(compute_leave_one_out_scores, "step int, label double")
    histogram = (
        aggregate_by(scored, ["step"], total="sum(label)", count="count(*)")
        .toArrow()
        .sort_by("step")
    )
    bins, totals, counts = (column.to_numpy() for column in histogram.columns)
    return bins * SCORE_STEP, isotonic_fit(totals, counts)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: KernelRidgeConfig = KernelRidgeConfig()
) -> QualityModel:
    """Fit a quality model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and other label values are ignored, and multiple labels for one id are averaged. Each row of a
    duplicated document is a separate example. If all labels are equal, every score is that label. With no training
    examples, every score is 1, so that no document is rejected without evidence.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(_build_training_examples(docs, labels), "examples")
        stddevs = _aggregate_elementwise(examples, "statistics", "stddev_pop")
        if not len(stddevs):
            log.warning("No document has a quality label, so all will be accepted")
            fallback_map = FourierMap.draw(np.ones(len(STATISTIC_NAMES)), config)
            return QualityModel(
                fallback_map, np.zeros(config.features + 1), np.zeros(1), np.ones(1)
            )
        feature_map = FourierMap.draw(np.maximum(stddevs, MIN_FEATURE_SCALE), config)
        gram, moments = _normal_equations(examples, feature_map)
        gram_inverse = np.linalg.pinv(
            gram + config.penalty * np.eye(len(gram)), hermitian=True
        )
        weights = gram_inverse @ moments
        return QualityModel(
            feature_map,
            weights,
            *_calibrate(examples, feature_map, weights, gram_inverse),
        )
