"""Exact top-k BM25 search over a bit-sliced signature index.

Summing the weights of the slices that contain a document gives an upper bound on its score. The documents
with the highest bounds are scored exactly from their text, which sets a score threshold for each query. Every
document whose bound reaches a threshold is then scored exactly, and the rest can be safely pruned.

The index is partitioned by document, so frequent terms do not produce long posting lists. Queries run
against it in blocks, and text is never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterspark.llm.batches import run_bounds, slice_batches
from meterspark.llm.signatures import (
    count_terms,
    hash_terms,
    estimate_max_term_counts,
    sign,
)
from meterspark.operators.relational import (
    derive,
    lookup_join,
    prefilter_by_keys,
    aggregate_by,
    union,
)
from meterspark.workspace import materialize_and_clean_up, materialize

# Target size of the terms in a query block, which is sent to every task. A single long query can exceed it.
QUERY_BLOCK_BYTES = 1 << 20
# The pruning threshold is the k-th best exact score among CANDIDATES_PER_RESULT * k candidates.
CANDIDATES_PER_RESULT = 3

_BYTES_PER_TERM = 24
_INDEX_BATCH_BYTES = 4 << 20
_CELLS_PER_BATCH = 1 << 20
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Document ids and the corresponding (query, document) score matrix.
Scores = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. Scoring uses integer arithmetic, so ranks do not depend on summation order.

    A term that occurs in ``df`` of the N documents has weight ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.
    A document with ``tf`` occurrences scores ``10 ** 9 * tf // (1000 * tf + k1_tenths * m)`` times that weight,
    where the length norm ``m`` is 100 for an average-length document and scales with length by ``b_percent``.
    """

    k1_tenths: int = 8
    b_percent: int = 90


class _QueryBlock:
    """A block of queries, built from rows of ``item_id``, ``term`` and ``weight``."""

    def __init__(self, rows: pa.Table, ranking: Bm25, n_documents: int, n_terms: int):
        rows = rows.sort_by("item_id")
        item_ids = rows["item_id"].to_numpy()
        encoded_terms = rows["term"].combine_chunks().dictionary_encode()
        self._starts = run_bounds(item_ids)[:-1]
        self.item_ids = item_ids[self._starts]
        self._terms = encoded_terms.dictionary
        self._term_of = encoded_terms.indices.to_numpy()
        self._hashes = hash_terms(self._terms)
        self._weights = rows["weight"].to_numpy()
        self._ranking = ranking
        self._n_documents = n_documents
        self._n_terms = n_terms
        self._lot = 8 * math.ceil(_CELLS_PER_BATCH / 8 / max(len(rows), 1))

    def _scores(
        self,
        term: np.ndarray,
        document: np.ndarray,
        count: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        k1 = self._ranking.k1_tenths
        b = self._ranking.b_percent
        length_norms = (
            100 - b + lengths.astype(object) * (b * self._n_documents) // self._n_terms
        ).astype(np.int64)
        tf_scores = np.zeros((len(self._terms), len(lengths)), np.int64)
        tf_scores[term, document] = (
            10**9 * count // (1000 * count + k1 * length_norms[document])
        )
        term_scores = tf_scores.take(self._term_of, axis=0)
        term_scores *= self._weights[:, None]
        return np.add.reduceat(term_scores, self._starts)

    def upper_bounds(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Scores]:
        """Yield upper bounds on the scores of the documents in the given index blocks."""
        for batch in batches:
            for doc_ids, lengths, packed_slices in zip(
                *(column.to_numpy(False) for column in batch.columns), strict=True
            ):
                slices = np.frombuffer(packed_slices, np.uint8).reshape(
                    -1, math.ceil(len(doc_ids) / 8)
                )
                for start in range(0, len(doc_ids), self._lot):
                    stop = start + self._lot
                    max_counts = estimate_max_term_counts(
                        slices[:, start // 8 : stop // 8],
                        self._hashes,
                        lengths[start:stop],
                    )
                    yield doc_ids[start:stop], self._scores(
                        *max_counts, lengths[start:stop]
                    )

    def exact_scores(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Scores]:
        """Yield exact scores computed from the document text."""
        for batch in slice_batches(batches, _INDEX_BATCH_BYTES):
            for start in range(0, len(batch), self._lot):
                docs = batch[start : start + self._lot]
                counts = count_terms(docs["text"])
                term_ids = (
                    pc.index_in(counts.terms, self._terms)
                    .fill_null(-1)
                    .to_numpy()[counts.term]
                )
                in_query = term_ids >= 0
                scores = self._scores(
                    term_ids[in_query],
                    counts.holder[in_query],
                    counts.count[in_query],
                    counts.lengths,
                )
                yield docs["doc_id"].to_numpy(), scores

    def best(self, score_batches: Iterable[Scores], k: int) -> Iterator[pa.RecordBatch]:
        """Yield the top k positive scores for each query, breaking ties by ascending ``doc_id``."""
        top_ids = top_scores = np.zeros((len(self.item_ids), k), np.int64)
        for doc_ids, scores in score_batches:
            is_candidate = (scores >= np.maximum(top_scores[:, -1:], 1)).any(axis=0)
            top_ids = np.hstack(
                [top_ids, np.tile(doc_ids[is_candidate], (len(top_scores), 1))]
            )
            top_scores = np.hstack([top_scores, scores[:, is_candidate]])
            order = np.lexsort((top_ids, -top_scores))[:, :k]
            top_ids = np.take_along_axis(top_ids, order, 1)
            top_scores = np.take_along_axis(top_scores, order, 1)
        hits = pa.record_batch(
            {
                "item_id": self.item_ids.repeat(k),
                "doc_id": top_ids.ravel(),
                "score": top_scores.ravel(),
            }
        )
        yield hits.filter(top_scores.ravel() > 0)


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank_sql = (
        "row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank"
    )
    return hits_df.selectExpr("item_id", rank_sql, "doc_id", "score").filter(
        f"rank <= {k}"
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        counts = count_terms(batch["text"])
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(counts.holder),
                "term": counts.terms.take(counts.term),
            }
        )


@dataclass(frozen=True)
class SignatureIndex:
    """A search index of ``docs``, their signature ``blocks``, and a ``vocabulary`` of document frequencies (``df``)."""

    docs: DataFrame
    blocks: DataFrame
    vocabulary: DataFrame
    n_documents: int
    n_terms: int

    def _search_block(self, terms_df: DataFrame, k: int, ranking: Bm25) -> DataFrame:
        queries = _QueryBlock(
            terms_df.toArrow(), ranking, self.n_documents, self.n_terms
        )
        n_candidates = CANDIDATES_PER_RESULT * k

        def rescore(candidates_df: DataFrame) -> DataFrame:
            # The prefilter's few false positives are also scored exactly, so they cannot change the final ranking.
            texts_df = prefilter_by_keys(
                self.docs,
                materialize(candidates_df.select("doc_id"), "chosen"),
                ["doc_id"],
            )
            hits_df = texts_df.mapInArrow(
                lambda batches: queries.best(queries.exact_scores(batches), k),
                _HITS_SCHEMA,
            )
            return _rank_top_k(hits_df, k)

        def select_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return queries.best(queries.upper_bounds(batches), n_candidates)

        kth_hits = (
            rescore(
                _rank_top_k(
                    self.blocks.mapInArrow(select_candidates, _HITS_SCHEMA),
                    n_candidates,
                )
            )
            .filter(f"rank = {k}")
            .toArrow()
        )
        thresholds = np.ones((len(queries.item_ids), 1), np.int64)
        thresholds[queries.item_ids.searchsorted(kth_hits["item_id"].to_numpy()), 0] = (
            kth_hits["score"].to_numpy()
        )

        def filter_by_threshold(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, upper_bounds in queries.upper_bounds(batches):
                yield pa.record_batch(
                    {"doc_id": doc_ids[(upper_bounds >= thresholds).any(axis=0)]}
                )

        return rescore(self.blocks.mapInArrow(filter_by_threshold, "doc_id bigint"))

    def search(
        self, items: DataFrame, k: int = 10, ranking: Bm25 = Bm25()
    ) -> DataFrame:
        """Return the top k documents per ``item_id`` and ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        Each item's terms are deduplicated. Only positive scores are returned, so an item may get fewer than
        k rows or none, and ties are broken by ascending ``doc_id``. Items with a null id are ignored, and
        items that share an id are merged into one query with the union of their terms.
        """
        if k < 1:
            raise ValueError("k must be positive")
        texts_df = items.selectExpr(
            "bigint(item_id) AS item_id", "binary(text) AS text"
        ).filter("item_id IS NOT NULL")
        query_terms_df = texts_df.mapInArrow(
            _extract_query_terms, "item_id bigint, term binary"
        ).distinct()
        weight_sql = (
            f"floor(1000 * ln({2 * self.n_documents + 2}D / (2 * df + 1))) AS weight"
        )
        weighted_terms_df = lookup_join(
            materialize(query_terms_df, "asked"), self.vocabulary, ["term"]
        ).selectExpr("item_id", "term", weight_sql)
        terms_df = materialize(weighted_terms_df, "query-terms")
        total_bytes = terms_df.selectExpr(
            f"coalesce(sum(length(term) + {_BYTES_PER_TERM}), 0)"
        ).first()[0]
        n_blocks = total_bytes // QUERY_BLOCK_BYTES + 1
        bucketed_df = derive(terms_df, block=f"pmod(xxhash64(item_id), {n_blocks})")
        searches = (
            partial(self._search_block, bucketed_df.filter(f"block = {n}"), k, ranking)
            for n in range(n_blocks)
        )
        return union(
            materialize_and_clean_up(items.sparkSession, "hits", search)
            for search in searches
        )


def _build_signature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _INDEX_BATCH_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        counts = count_terms(batch["text"])
        for doc_indices, slices in sign(counts):
            yield pa.record_batch(
                {
                    "doc_ids": [doc_ids[doc_indices]],
                    "lengths": [counts.lengths[doc_indices]],
                    "slices": [slices.tobytes()],
                }
            )


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _INDEX_BATCH_BYTES):
        counts = count_terms(batch["text"])
        yield pa.record_batch({"term": counts.terms, "df": np.bincount(counts.term)})


def build_index(docs: DataFrame) -> SignatureIndex:
    """Build a reusable search index over the full text of each document, without truncation.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Rows with a null id
    or no terms (such as a null text) are skipped. Every other row is a document, so duplicate rows are counted
    and ranked separately. Extra columns are ignored, and an index of an empty table matches nothing.
    """
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(text) AS text"
    ).filter("doc_id IS NOT NULL")
    signatures_df = texts_df.mapInArrow(
        _build_signature_blocks,
        "doc_ids array<bigint>, lengths array<bigint>, slices binary",
    )
    blocks_df = materialize(signatures_df, "signatures")
    vocabulary_df = aggregate_by(
        texts_df.select("text").mapInArrow(_holders, "term binary, df bigint"),
        ["term"],
        df="sum(df)",
    )
    corpus_stats = (
        blocks_df.selectExpr("explode(lengths) AS length")
        .selectExpr("count(*)", "coalesce(sum(length), 0)")
        .first()
    )
    return SignatureIndex(
        texts_df,
        blocks_df,
        materialize_and_clean_up(
            docs.sparkSession, "vocabulary", lambda: vocabulary_df
        ),
        *corpus_stats,
    )
