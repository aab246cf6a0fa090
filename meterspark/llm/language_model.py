"""Score texts with an n-gram language model stored in log-frequency Bloom filters.

A text is tokenized into words, with A to Z lowercased, followed by an end token. Every n-gram in the
training texts is counted under a 64-bit hash key. The keys are range-partitioned into *segments* of
bounded size, each holding a Bloom filter of its n-grams and the exact counts of its unigrams.

A model within the broadcast limit is broadcast to the workers. A larger model stays distributed, and
the lookups are shuffled to its segments instead. Both strategies produce the same scores.
"""

import math
from collections.abc import Buffer, Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from meterspark.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    run_bounds,
    slice_batches,
    text_slices,
)
from meterspark.llm.bloom import build_filter, probe_counts
from meterspark.llm.words import GOLDEN_RATIO_64, mix64, bounds_to_indices, split_words
from meterspark.operators.relational import union
from meterspark.workspace import materialize_and_clean_up, materialize, scratch_scope

MAX_BROADCAST_BYTES = 192 << 20
# Approximate bytes of training text per segment, for each n-gram order.
SEGMENT_TEXT_BYTES = 16 << 20
MIN_SEGMENTS = 16
# The number of n-grams a task pre-aggregates before the shuffle, and the bytes of text per chunk of probes.
COUNT_BUFFER_SIZE = 3_000_000
CHUNK_BYTES = 4 << 20
# Texts are scored in this many passes, so that only some of the probes and their results are on disk at a time.
NUM_PASSES = 4
# Additive smoothing constant, applied to every token and to one extra token that represents all unknown ones.
PSEUDO_COUNT = 0.1

# Unigram keys are odd and higher-order n-gram keys are even. This key marks the end of a text.
_END_TOKEN = GOLDEN_RATIO_64 | 1
_SEGMENT_ARRAYS = ("bits", "tokens", "counts")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _compute_ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key of the n-gram ending at each token for each order, a validity mask, and the text offsets.

    The end token also serves as the start token of a text, and no n-gram extends further back than that.
    """
    word_slices = [split_words(texts[text_slice]) for text_slice in text_slices(texts)]
    tokens = np.concatenate(
        [
            np.insert(words.hashes | 1, words.bounds[1:], _END_TOKEN)
            for words in word_slices
        ]
    )
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(words.bounds) + 1 for words in word_slices])
    )
    keys = [tokens]
    for _ in range(1, order):
        keys.append(mix64(np.roll(keys[-1], 1) * GOLDEN_RATIO_64 + tokens) << 1)
    position = np.arange(len(tokens)) - offsets[bounds_to_indices(offsets)]
    return np.stack(keys), position + 1 >= np.arange(order)[:, None], offsets


def _get_segment_ids(keys: np.ndarray, n_segments: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_segments) >> 32).astype(np.int32)


def _group_by_segment(
    keys: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted keys by segment, returning the distinct segment ids and the offsets of their keys."""
    segment_ids = _get_segment_ids(keys, n_segments)
    offsets = run_bounds(segment_ids)
    return segment_ids[offsets[:-1]], offsets


def _partition_by_segment(rows: DataFrame) -> DataFrame:
    """Assign segments to partitions round-robin. They are few and equally sized, so hashing would cause skew."""
    return rows.repartitionById(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "segment"
    )


def _flatten_to_uint64(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().view(np.uint64)


def _count_partial_ngrams(docs: DataFrame, order: int, n_segments: int) -> DataFrame:
    def aggregate_counts(buffered_keys: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffered_keys), return_counts=True)
        segment_ids, offsets = _group_by_segment(keys, n_segments)
        return pa.record_batch(
            {
                "segment": segment_ids,
                "keys": to_list_array(keys, offsets),
                "counts": to_list_array(counts, offsets),
            }
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_keys = []
        for batch in slice_batches(batches):
            keys, valid_mask, _ = _compute_ngram_keys(batch["text"], order)
            buffered_keys.append(keys[valid_mask])
            if sum(map(len, buffered_keys)) >= COUNT_BUFFER_SIZE:
                yield aggregate_counts(buffered_keys)
                buffered_keys = []
        if buffered_keys:
            yield aggregate_counts(buffered_keys)

    return docs.select("text").mapInArrow(
        count_ngrams, "segment int, keys array<bigint>, counts array<bigint>"
    )


def _build_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one segment, merging partial counts incrementally so that frequent n-grams use no extra memory."""
    keys = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, _flatten_to_uint64(batch["keys"])])
        counts = np.concatenate([counts, batch["counts"].flatten()])
        sort_order = np.argsort(keys, kind="stable")
        starts = run_bounds(keys[sort_order])[:-1]
        keys = keys[sort_order[starts]]
        counts = np.add.reduceat(counts[sort_order], starts)
    is_unigram = keys & 1 == 1
    arrays = dict(
        zip(
            _SEGMENT_ARRAYS,
            (build_filter(keys, counts), keys[is_unigram], counts[is_unigram]),
        )
    )
    yield pa.record_batch(
        {
            "segment": batch["segment"][:1],
            **{name: [values.tobytes()] for name, values in arrays.items()},
            "n_tokens": [counts[is_unigram].sum()],
            "n_distinct": [is_unigram.sum()],
            "n_bytes": [sum(values.nbytes for values in arrays.values())],
        }
    )


def _lookup_counts(
    keys: np.ndarray, buffers: Iterable[Buffer], *filter_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Look up keys in one or more concatenated segments, returning Bloom filter estimates and exact unigram counts."""
    bits, tokens, counts = (np.frombuffer(buffer, np.uint64) for buffer in buffers)
    exact_counts = np.zeros(len(keys), np.int64)
    if len(tokens):
        unigram_indices = np.flatnonzero(keys & 1)
        positions = np.minimum(
            np.searchsorted(tokens, keys[unigram_indices]), len(tokens) - 1
        )
        exact_counts[unigram_indices] = np.where(
            tokens[positions] == keys[unigram_indices], counts[positions], 0
        )
    return probe_counts(bits, keys, *filter_bounds), exact_counts


def _probe_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the counts for each probe row. The input must be sorted so that each segment precedes its probes."""
    segment_buffers = ()
    for batch in batches:
        is_segment = batch["chunk"].is_null().to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            run_bounds(batch["segment"].to_numpy(), is_segment)
        ):
            rows = batch[start:stop]
            if is_segment[start]:
                segment_buffers = [
                    rows[name][0].as_buffer() for name in _SEGMENT_ARRAYS
                ]
                continue
            offsets = lengths_to_offsets(rows["keys"].value_lengths().to_numpy())
            approx_counts, exact_counts = (
                to_list_array(counts, offsets)
                for counts in _lookup_counts(
                    _flatten_to_uint64(rows["keys"]), segment_buffers
                )
            )
            yield rows.select(["chunk", "segment"]).append_column(
                "probed", approx_counts
            ).append_column("exact", exact_counts)


def _assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk_id, batch in enumerate(
        slice_batches(batches, CHUNK_BYTES), TaskContext.get().partitionId() << 32
    ):
        yield batch.append_column("chunk", pa.array(np.full(len(batch), chunk_id)))


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting n-gram counts to probabilities.

    A unigram's probability is its count plus :data:`PSEUDO_COUNT`, normalized. Each higher order updates
    the lower-order estimate p to ``(count + strength * p) / (context_count + strength)``.
    """

    order: int
    strength: float
    train_tokens: int
    distinct_tokens: int

    def scores(
        self,
        docs: pa.RecordBatch,
        lookup_fn: Callable[[np.ndarray], Iterable[np.ndarray]],
    ) -> pa.RecordBatch:
        """Score documents, using ``lookup_fn`` to get the approximate and exact counts of sorted distinct keys."""
        keys, valid_mask, offsets = _compute_ngram_keys(docs["text"], self.order)
        distinct_keys, inverse = np.unique(keys[valid_mask], return_inverse=True)
        approx_counts, exact_counts = lookup_fn(distinct_keys)
        counts = np.zeros(keys.shape)
        exact_counts = exact_counts[inverse[: offsets[-1]]]
        counts[valid_mask] = approx_counts[inverse]

        total = self.train_tokens + PSEUDO_COUNT * (self.distinct_tokens + 1)
        capped_counts = np.minimum(counts[0], self.train_tokens)
        probabilities = (capped_counts + PSEUDO_COUNT) / total
        for ngram_counts, is_valid in zip(counts[1:], valid_mask[1:]):
            # An n-gram is never more frequent than its prefix or suffix, so capping corrects many false positives.
            context_counts = np.roll(capped_counts, 1) * is_valid
            capped_counts = np.minimum(
                ngram_counts, np.minimum(context_counts, capped_counts)
            )
            probabilities = (capped_counts + self.strength * probabilities) / (
                context_counts + self.strength
            )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(
                    exact_counts > 0, offsets[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10((exact_counts + PSEUDO_COUNT) / total), offsets[:-1]
                ),
                "score": np.add.reduceat(np.log10(probabilities), offsets[:-1]),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. ``table`` has one row per segment, and ``segments`` is the number of segments."""

    table: DataFrame
    segments: int
    n_bytes: int
    smoothing: Smoothing

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the log10 probability of the full text, without truncation. ``base_score`` is the same under
        a unigram model with exact counts, and ``n_known`` counts the tokens seen in training.
        A null or empty text consists of the end token only. Null ids and duplicate rows are scored normally,
        extra columns are ignored, and empty input produces an empty result.
        """
        texts_df = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
        return (
            self._score_in_place(texts_df)
            if self.n_bytes <= max_broadcast_bytes
            else self._score_by_shuffle(texts_df)
        )

    def _score_in_place(self, texts_df: DataFrame) -> DataFrame:
        buffers, offsets = [bytearray() for _ in _SEGMENT_ARRAYS], [0]
        for row in self.table.sort("segment").toLocalIterator():
            for buffer, name in zip(buffers, _SEGMENT_ARRAYS):
                buffer += row[name]
            offsets.append(len(buffers[0]) // 8)
        broadcast_buffers, offsets, smoothing = (
            texts_df.sparkSession.sparkContext.broadcast(buffers),
            np.array(offsets),
            self.smoothing,
        )

        def lookup_keys(keys: np.ndarray) -> tuple[np.ndarray, ...]:
            segment_ids = _get_segment_ids(keys, len(offsets) - 1)
            return _lookup_counts(
                keys,
                broadcast_buffers.value,
                offsets[segment_ids],
                offsets[segment_ids + 1],
            )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                smoothing.scores(batch, lookup_keys) for batch in slice_batches(batches)
            )

        return texts_df.mapInArrow(score_batches, _SCORES_SCHEMA)

    def _score_by_shuffle(self, texts_df: DataFrame) -> DataFrame:
        n_segments = self.segments
        smoothing = self.smoothing

        def build_probes(chunk: pa.Table) -> pa.Table:
            keys, valid_mask, _ = _compute_ngram_keys(
                chunk["text"].combine_chunks(), smoothing.order
            )
            keys = np.sort(keys[valid_mask])
            keys = keys[run_bounds(keys)[:-1]]
            segment_ids, offsets = _group_by_segment(keys, n_segments)
            chunk_ids = pa.repeat(chunk["chunk"][0], len(segment_ids))
            return pa.table(
                {
                    "chunk": chunk_ids,
                    "segment": segment_ids,
                    "keys": to_list_array(keys, offsets),
                }
            )

        def run_probes(grouped_chunks: GroupedData) -> DataFrame:
            probes_df = grouped_chunks.applyInArrow(
                build_probes, "chunk bigint, segment int, keys array<bigint>"
            )
            partitioned_df = _partition_by_segment(
                union([self.table, probes_df])
            ).sortWithinPartitions("segment", "chunk")
            return partitioned_df.mapInArrow(
                _probe_segments,
                "chunk bigint, segment int, probed array<double>, exact array<bigint>",
            )

        def score_chunk(chunk: pa.Table, probe_results: pa.Table) -> pa.Table:
            # Sorting by segment aligns the results with the chunk's sorted distinct keys.
            sorted_results = probe_results.sort_by("segment")
            counts = [
                sorted_results[name].combine_chunks().flatten().to_numpy()
                for name in ("probed", "exact")
            ]
            return pa.table(
                smoothing.scores(
                    pa.concat_batches(chunk.to_batches()), lambda _: counts
                )
            )

        def score_pass(pass_index: int) -> DataFrame:
            grouped_chunks = chunks_df.filter(
                f"pmod(xxhash64(chunk), {NUM_PASSES}) = {pass_index}"
            ).groupBy("chunk")
            probe_results_df = materialize(run_probes(grouped_chunks), "answers")
            return grouped_chunks.cogroup(
                probe_results_df.groupBy("chunk")
            ).applyInArrow(score_chunk, _SCORES_SCHEMA)

        with_chunk_ids_df = texts_df.mapInArrow(
            _assign_chunk_ids, "doc_id bigint, text string, chunk bigint"
        )
        chunks_df = materialize(with_chunk_ids_df, "chunks")
        return union(
            materialize_and_clean_up(
                texts_df.sparkSession, "scores", partial(score_pass, pass_index)
            )
            for pass_index in range(NUM_PASSES)
        )


def train_language_model(
    docs: DataFrame, order: int = 2, strength: float = 500.0
) -> LanguageModel:
    """Train a model on all n-grams up to ``order`` in the ``text`` column; see :class:`Smoothing` for ``strength``.

    Nothing is pruned, so the model grows with the corpus. Null texts are treated as empty, and duplicate rows
    are each counted. A model trained on empty input has no known tokens and gives every text a score of 0.
    """
    if order < 1 or strength <= 0:
        raise ValueError("order and strength must be positive")
    spark = docs.sparkSession
    text_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_segments = max(MIN_SEGMENTS, math.ceil(order * text_bytes / SEGMENT_TEXT_BYTES))
    empty_array_sql = "CAST(array() AS array<bigint>)"
    empty_segments_df = spark.range(n_segments).selectExpr(
        "int(id) AS segment",
        f"{empty_array_sql} AS keys",
        f"{empty_array_sql} AS counts",
    )
    counts_df = _partition_by_segment(
        _count_partial_ngrams(docs, order, n_segments).unionByName(empty_segments_df)
    )
    array_fields = ", ".join(f"{name} binary" for name in _SEGMENT_ARRAYS)
    schema = f"segment int, {array_fields}, n_tokens bigint, n_distinct bigint, n_bytes bigint"
    segments_df = materialize_and_clean_up(
        spark,
        "language-model",
        lambda: counts_df.groupBy("segment").applyInArrow(_build_segment, schema),
    )
    n_tokens, n_distinct, n_bytes = segments_df.selectExpr(
        "sum(n_tokens)", "sum(n_distinct)", "sum(n_bytes)"
    ).first()
    smoothing = Smoothing(order, strength, n_tokens, n_distinct)
    return LanguageModel(
        segments_df.select("segment", *_SEGMENT_ARRAYS), n_segments, n_bytes, smoothing
    )


def evaluate_smoothing_strengths(
    docs: DataFrame, strengths: Sequence[float], order: int = 2
) -> dict[float, float | None]:
    """Return the perplexity of each strength on a 10% validation split, training on the rest. Lower is better.

    Pass training rows only. They are split by a hash of the text so that duplicates cannot leak across the split,
    and n-grams are counted once for all strengths. If the validation set is empty, every perplexity is ``None``.
    """
    if min(strengths, default=0) <= 0:
        raise ValueError("Give at least one strength, and only positive ones")
    validation_filter = "pmod(xxhash64(coalesce(text, '')), 10) = 0"
    perplexities = {}
    with scratch_scope(docs.sparkSession):
        model = train_language_model(docs.filter(f"NOT ({validation_filter})"), order)
        for strength in strengths:
            scored_df = replace(
                model, smoothing=replace(model.smoothing, strength=strength)
            ).score(docs.filter(validation_filter))
            perplexities[strength] = scored_df.selectExpr(
                "power(10, -sum(score) / sum(n_tokens))"
            ).first()[0]
    return perplexities
