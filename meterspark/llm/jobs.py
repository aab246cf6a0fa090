"""Jobs that run the operators with their production settings on the tables in a data directory."""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.batches import lengths_to_offsets, use_small_batches
from meterspark.llm.bpe import Vocabulary, decode, encode, read_vocabulary
from meterspark.llm.language_model import train_language_model
from meterspark.llm.lexical_search import build_index
from meterspark.llm.line_dedup import dedup_lines
from meterspark.llm.minhash import near_duplicate_groups
from meterspark.llm.mixing import Mixture, plan_mix
from meterspark.llm.passage_dedup import remove_repeated_passages
from meterspark.llm.pivot_index import near_duplicate_vectors
from meterspark.llm.quality import QualityModel, fit_quality_model
from meterspark.llm.secret_scan import build_dictionary, train_scanner
from meterspark.llm.sharding import (
    SHARD_BYTES,
    TEXT_BYTES_SQL,
    build_shard_directory,
    write_shards,
)
from meterspark.llm.top_k import top_k_search
from meterspark.llm.vector_codes import fit_product_code
from meterspark.operators.relational import lookup_join, aggregate_by
from meterspark.sources.tables import table_path
from meterspark.workspace import materialize, new_folder

MIN_QUALITY = 0.7
MIXTURE = Mixture(weights=(5, 2, 1))
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Documents held out of each model's training set for evaluation.
QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 10 = 0"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings``, and configure the session for long texts."""
    use_small_batches(spark)
    return spark.read.parquet(table_path(data_dir, table))


def train_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier to the ``labels`` table, excluding the holdout set."""
    return fit_quality_model(
        docs,
        read_corpus(spark, data_dir, "labels").filter(f"NOT {QUALITY_HOLDOUT_FILTER}"),
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    docs = read_corpus(spark, data_dir)
    shard_directory = build_shard_directory(docs, max_bytes)
    sharded_df = write_shards(
        docs, shard_directory, target or new_folder(spark, "shards")
    )
    return lookup_join(
        sharded_df.selectExpr("doc_id", f"{TEXT_BYTES_SQL} AS n_bytes", "shard_id"),
        shard_directory,
        ["shard_id"],
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag those that meet the threshold."""
    docs = read_corpus(spark, data_dir)
    scored_df = train_quality_classifier(spark, docs, data_dir).score(docs)
    return scored_df.selectExpr(
        "doc_id",
        f"{QUALITY_HOLDOUT_FILTER} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}) AS predicted",
    )


def _token_ids_digest(token_ids: str) -> Column:
    # Use an iterator UDF, like the decoder, so that both run in the same Python worker.
    @F.arrow_udf("string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            ids, offsets = id_lists.flatten().to_numpy().astype(
                "<u4"
            ), lengths_to_offsets(id_lists.value_lengths().to_numpy())
            yield pa.array(
                [
                    hashlib.sha256(ids[start:stop]).hexdigest()
                    for start, stop in pairwise(offsets)
                ]
            )

    return digest(token_ids)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text for auditing."""
    vocab = vocabulary(tokenizer_dir)
    return decode(encode(read_corpus(spark, data_dir), vocab), vocab).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _token_ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_documents(
    spark: SparkSession, data_dir: str, mixture: Mixture = MIXTURE
) -> DataFrame:
    """Return the number of words that each document row contributes to the mixture, including repeats."""
    plan_df = plan_mix(read_corpus(spark, data_dir), mixture).selectExpr(
        "*", "explode(sequence(1L, n_rows))"
    )
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches among all vectors for each vector whose id is a multiple of 100."""
    return top_k_search(
        read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0
    )


def scan_for_secrets(
    spark: SparkSession, data_dir: str, findings: DataFrame
) -> DataFrame:
    """Train a scanner on labelled ``findings`` and report the secrets in the documents, using ``source`` as the path."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    return train_scanner(findings, build_dictionary(docs)).scan(docs)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the 90% that are not held out."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(f"NOT {LANGUAGE_HOLDOUT_FILTER}"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{LANGUAGE_HOLDOUT_FILTER} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.smoothing.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles."""
    return near_duplicate_groups(read_corpus(spark, data_dir))


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that have the same label and a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def dedup_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and summarize the result per document."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 documents for each benchmark item, as contamination candidates."""
    return build_index(read_corpus(spark, data_dir)).search(
        read_corpus(spark, data_dir, "benchmark")
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 bytes and report per-vector and per-label error, each null on 64-bit overflow."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    quantizer = fit_product_code(embeddings)
    encoded_df = materialize(
        quantizer.encode(embeddings).select("vec_id", "label", "code", "error"), "codes"
    )
    label_errors_df = aggregate_by(
        encoded_df,
        ["label"],
        label_error="if(every(error IS NOT NULL), try_sum(error), NULL)",
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantizer.codebooks.flat)).encode()
    ).hexdigest()
    return lookup_join(encoded_df, label_errors_df, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )
