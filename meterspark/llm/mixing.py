"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within a source, the documents' expected copy counts are accumulated from a single random offset, and a
document is sampled once for each integer that its interval crosses. Its copy count is thus its expectation
rounded down or up. Documents are sorted by size, which makes the rounding errors cancel: a source
misses its target by no more than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.prefix_sums import running_total
from meterspark.llm.rows import (
    DOCUMENT_KEY,
    WORD_COUNT_SQL,
    alias_expressions,
    pack_rows,
    unpack_rows,
)
from meterspark.operators.relational import derive, lookup_join, aggregate_by
from meterspark.workspace import materialize_and_clean_up, materialize

_MIX_KEY = {**DOCUMENT_KEY, "source": "CAST(source AS string)"}
# Expected copy counts are exact decimals, so that sums do not depend on summation order.
_COPIES_TYPE = "decimal(20, 12)"


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words to sample from each source.

    ``weights`` maps sources to weights, where ``None`` is the null source and unlisted sources have weight
    zero. A plain sequence is instead cycled over the sources in code point order, nulls last.
    A total of ``budget`` times the corpus word count is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size; the excess is redistributed by weight to sources below their cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "A mixture needs weights and a budget of zero or more, and at least one repeat"
            )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered = running_total(sources, [], [F.col("source").asc_nulls_last()], F.lit(1))
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("total") - 1) % len(weights)]
    ).drop("total")


def _compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap_sql = f"{mixture.max_repeats} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped_sql = f"weight > 0 AND {words_per_weight!r}D * weight >= {cap_sql}"
        total_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped_sql}, {cap_sql}, 0))",
            f"sum(CAST(if({is_capped_sql}, 0, weight) AS decimal(28, 14)))",
        ).first()
        next_words_per_weight = (
            (mixture.budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.selectExpr(
                "source",
                "source_size",
                f"least({words_per_weight!r}D * weight, {cap_sql}) AS target",
            )
        words_per_weight = next_words_per_weight


def _sample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    doc_sizes = materialize(
        docs.selectExpr(
            *alias_expressions(_MIX_KEY), f"CAST({WORD_COUNT_SQL} AS bigint) AS size"
        ),
        "sizes",
    )
    sources = materialize(
        _assign_source_weights(
            aggregate_by(doc_sizes, ["source"], source_size="sum(size)"),
            mixture.weights,
        ),
        "sources",
    )
    distinct_docs = aggregate_by(
        doc_sizes, [*_MIX_KEY, "size"], n_rows="count(*)", words="sum(size)"
    )
    with_expected = derive(
        lookup_join(
            distinct_docs, _compute_source_targets(sources, mixture), ["source"]
        ),
        expected=f"CAST(coalesce(try_divide(target, source_size), 0) AS {_COPIES_TYPE})",
        lot=f"xxhash64({mixture.seed}, doc_id, text_hash)",
    )
    cumulative = running_total(
        with_expected, ["source"], ["words", "lot", *DOCUMENT_KEY], F.col("expected")
    )
    offset_sql = f"CAST(pmod(xxhash64({mixture.seed}, source), 1000000000) / 1e9 AS {_COPIES_TYPE})"
    copies_sql = f"CAST(floor(total + {offset_sql}) - floor(total - expected + {offset_sql}) AS int)"
    return cumulative.selectExpr(
        *_MIX_KEY, "size", "n_rows", "source_size", "target", f"{copies_sql} AS copies"
    )


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each document's key, ``size`` in words, number of ``copies``, and its source's ``source_size`` and ``target``.

    Null is treated as a separate source. Null and empty texts have size zero, and a source without
    words gets no copies. Long texts are not truncated. Rows with the same id, source and text, including null
    ids, all count towards their source's size. They collapse to one plan row, with their count in
    ``n_rows``, and ``copies`` applies to each. Ties in size are broken by a seeded hash, so the plan is deterministic.
    Other columns are ignored, and empty input gives an empty plan.
    """
    return materialize_and_clean_up(
        docs.sparkSession, "mix-plan", lambda: _sample_documents(docs, mixture)
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, numbering the copies from 1 in ``copy_no``.

    An existing ``copy_no`` column is replaced, and all other columns pass through.
    """
    sampled = plan_mix(docs, mixture).filter("copies > 0").select(*_MIX_KEY, "copies")
    repeated = lookup_join(
        pack_rows(docs, **_MIX_KEY), sampled, list(_MIX_KEY)
    ).selectExpr("row", "explode(sequence(1, copies)) AS copy")
    return unpack_rows(repeated, copy_no="copy")
