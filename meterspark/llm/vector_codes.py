"""Compress embeddings to one byte per subvector using product quantisation with exact integer arithmetic.

Vectors are split into equal-length subvectors, and k-means fits one codebook per subspace on all rows.
There is no floating-point error, so codebooks and codes are identical on any cluster and for any partitioning.
Only codebooks and centroid sums are collected to the driver, and the vectors are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.llm.batches import matrix_to_binary_array, matrix_to_list_array
from meterspark.llm.exact_products import nearest_rows, split_limbs
from meterspark.llm.rows import pack_rows, unpack_rows
from meterspark.llm.vectors import IS_FINITE_SQL, as_matrix
from meterspark.operators.relational import aggregate_by

# Partial sums are split into limbs of this many bits, so Spark can sum billions of them without overflow.
_SUM_BITS = 30


@dataclass(frozen=True)
class ProductCodeConfig:
    """The number of subvectors per vector (``parts``) and of centroids per codebook (``entries``).

    A component x is converted to the fixed-point integer ``floor(x * 2 ** fraction_bits)``.
    """

    parts: int = 16
    entries: int = 64
    fraction_bits: int = 8

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "A code needs at least one part, and from 1 to 256 entries per codebook"
            )


def _to_fixed_point_bigints(vectors: np.ndarray, fraction_bits: int) -> np.ndarray:
    return np.frompyfunc(lambda x: math.floor(Fraction(x) * 2**fraction_bits), 1, 1)(
        vectors
    )


def _assign_codes(
    vectors: np.ndarray, codebooks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nearest, distances = zip(
        *map(nearest_rows, np.hsplit(vectors, len(codebooks)), codebooks), strict=True
    )
    return np.column_stack(nearest), sum(distances)


@dataclass(frozen=True)
class ProductCode:
    """A fitted product quantiser. ``codebooks`` holds Python integers indexed by subspace, centroid and dimension."""

    codebooks: np.ndarray
    fraction_bits: int

    def _assigned(self, embeddings: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield row indices, fixed-point vectors, codes and errors: first for int64 rows, then for big-integer rows."""
        num_subspaces, _, subvector_dim = self.codebooks.shape
        vectors = as_matrix(embeddings, num_subspaces * subvector_dim).astype(
            np.float64
        )
        if vectors.shape[1] > num_subspaces * subvector_dim:
            raise ValueError(
                f"The codebooks cover {num_subspaces * subvector_dim} components, not {vectors.shape[1]}"
            )
        limit = 1 << (60 - (vectors.shape[1] - 1).bit_length()) // 2
        clipped = vectors.clip(
            -limit / 2**self.fraction_bits, limit / 2**self.fraction_bits
        )
        fixed_point = np.floor(clipped * 2**self.fraction_bits).astype(np.int64)
        centroids = self.codebooks.clip(-limit, limit)
        codes, errors = _assign_codes(fixed_point, centroids.astype(np.int64))
        # Clipping can only move a centroid closer, so a nearest centroid that was not clipped is the true nearest.
        is_nearest_clipped = (centroids != self.codebooks).any(axis=2)[
            np.arange(num_subspaces), codes
        ]
        needs_bigint = (clipped != vectors).any(axis=1) | is_nearest_clipped.any(axis=1)
        yield np.flatnonzero(~needs_bigint), fixed_point[~needs_bigint], codes[
            ~needs_bigint
        ], errors[~needs_bigint]
        if needs_bigint.any():
            fixed_point = _to_fixed_point_bigints(
                vectors[needs_bigint], self.fraction_bits
            )
            yield np.flatnonzero(needs_bigint), fixed_point, *_assign_codes(
                fixed_point, self.codebooks
            )

    def _sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one partition's sum and count of the subvectors assigned to each centroid, split into limbs."""
        num_subspaces, num_centroids, subvector_dim = self.codebooks.shape
        totals = np.zeros((num_subspaces, num_centroids, subvector_dim + 1), object)
        for batch in batches:
            for indices, fixed_point, codes, _ in self._assigned(batch["embedding"]):
                augmented = np.insert(
                    fixed_point.reshape(len(indices), num_subspaces, subvector_dim),
                    subvector_dim,
                    1,
                    axis=2,
                )
                batch_sums = np.zeros(totals.shape, fixed_point.dtype)
                np.add.at(batch_sums, (np.arange(num_subspaces), codes), augmented)
                totals += batch_sums.astype(object)
        for limb_index, limbs in enumerate(split_limbs(totals.ravel(), _SUM_BITS)):
            nonzero = np.flatnonzero(limbs)
            yield pa.record_batch(
                {
                    "cell": nonzero,
                    "place": np.full(len(nonzero), limb_index),
                    "limb": limbs[nonzero],
                }
            )

    def refined(self, embeddings: DataFrame) -> "ProductCode":
        """Return the quantiser after one k-means iteration.

        Each centroid becomes the mean of its assigned subvectors, rounded down. Empty clusters keep their centroid.
        """
        vectors = embeddings.select("embedding").filter(IS_FINITE_SQL)
        partial_sums = vectors.mapInArrow(
            self._sums, "cell bigint, place bigint, limb bigint"
        )
        num_subspaces, num_centroids, subvector_dim = self.codebooks.shape
        totals = np.zeros((num_subspaces, num_centroids, subvector_dim + 1), object)
        for flat_index, limb_index, limb in aggregate_by(
            partial_sums, ["cell", "place"], limb="sum(limb)"
        ).collect():
            totals.flat[flat_index] += limb << _SUM_BITS * limb_index
        counts = totals[..., -1:]
        return replace(
            self,
            codebooks=np.where(
                counts > 0, totals[..., :-1] // np.maximum(counts, 1), self.codebooks
            ),
        )

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Return the rows with finite embeddings, adding a ``code`` of one byte per subvector and its squared ``error``.

        Existing columns with those names are replaced. Ties go to the lowest centroid index. Large components
        are also encoded exactly, and an error that overflows int64 is null.
        """

        @F.arrow_udf("code binary, error bigint")
        def encode_udf(vectors: pa.Array) -> pa.Array:
            codes = np.zeros((len(vectors), len(self.codebooks)), np.uint8)
            errors = np.zeros(len(vectors), np.int64)
            for indices, _, subset_codes, subset_errors in self._assigned(vectors):
                codes[indices], errors[indices] = subset_codes, np.where(
                    subset_errors < 2**63, subset_errors, -1
                )
            return pa.StructArray.from_arrays(
                [matrix_to_binary_array(codes), pa.array(errors, mask=errors < 0)],
                ["code", "error"],
            )

        encoded = pack_rows(embeddings.filter(IS_FINITE_SQL)).withColumn(
            "coded", encode_udf("row.embedding")
        )
        return unpack_rows(encoded, code="coded.code", error="coded.error")

    def decode(self, df: DataFrame) -> DataFrame:
        """Add or replace ``decoded``, the vector reconstructed from each ``code``. A null code decodes to null."""
        centroids = (self.codebooks / 2**self.fraction_bits).astype(np.float64)

        @F.arrow_udf("array<double>")
        def decode_udf(codes: pa.Array) -> pa.Array:
            dict_encoded = codes.dictionary_encode()
            centroid_ids = np.frombuffer(
                b"".join(dict_encoded.dictionary.to_pylist()), np.uint8
            ).reshape(-1, len(centroids))
            vectors = np.hstack(
                [
                    codebook[centroid_ids[:, subspace]]
                    for subspace, codebook in enumerate(centroids)
                ]
            )
            return matrix_to_list_array(vectors).take(dict_encoded.indices)

        return df.withColumn("decoded", decode_udf("code"))


def fit_product_code(
    embeddings: DataFrame,
    config: ProductCodeConfig = ProductCodeConfig(),
    num_iterations: int = 2,
) -> ProductCode:
    """Initialise the codebooks from the vectors with the lowest ``vec_id``, then run k-means on all rows.

    Vectors that are null or contain null or non-finite components are skipped. The rest are zero-padded to a
    common length divisible by ``config.parts``. Null ids sort last, ties are broken by the vector, and duplicate
    rows are not removed. With fewer rows than ``config.entries`` the codebooks are shorter, and with no rows
    they are empty.
    """
    valid_df = embeddings.select("vec_id", "embedding").filter(IS_FINITE_SQL)
    subvector_dim = valid_df.selectExpr(
        f"greatest(ceil(max(size(embedding)) / {config.parts}), 1)"
    ).first()[0]
    seed_rows = (
        valid_df.orderBy(F.col("vec_id").asc_nulls_last(), "embedding")
        .limit(config.entries)
        .toArrow()
    )
    vectors = as_matrix(
        seed_rows["embedding"].combine_chunks(), config.parts * subvector_dim
    ).astype(np.float64)
    codebooks = np.stack(
        np.hsplit(_to_fixed_point_bigints(vectors, config.fraction_bits), config.parts)
    )
    quantiser = ProductCode(codebooks, config.fraction_bits)
    for _ in range(num_iterations):
        quantiser = quantiser.refined(valid_df)
    return quantiser
