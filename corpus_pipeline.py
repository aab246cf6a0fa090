"""Five-stage pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage is materialized to shared storage and read back by the next, so losing an executor recomputes
at most part of one stage. All stages but the last preserve the input columns, regardless of their
names, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.llm.batches import use_small_batches
from meterspark.llm.bpe import decode, encode
from meterspark.llm.jobs import (
    MIN_QUALITY,
    MIXTURE,
    train_quality_classifier,
    read_corpus,
    vocabulary,
)
from meterspark.llm.line_dedup import dedup_lines
from meterspark.llm.minhash import drop_near_duplicates
from meterspark.llm.mixing import mix_sources
from meterspark.llm.rows import pack_except_text, unpack_rows
from meterspark.workspace import materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents whose quality classifier score is below ``MIN_QUALITY``.

    Null text is scored as an empty string, long texts are not truncated, and identical texts get the same
    result regardless of id. If there are no labelled documents, all documents are kept.
    """
    use_small_batches(spark)
    scored_df = train_quality_classifier(spark, docs, data_dir).score(
        pack_except_text(docs)
    )
    return unpack_rows(scored_df.filter(F.col("score") >= MIN_QUALITY), text="text")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate similar lines across the corpus and drop documents that become blank as a result.

    The occurrence in the document with the lowest id is kept (nulls first). Null and empty texts pass through
    unchanged, long lines are not truncated, and rows with the same id and text get the same result.
    """
    use_small_batches(spark)
    deduped_df = dedup_lines(pack_except_text(docs, "doc_id")).filter(
        r"removed_lines = 0 OR text RLIKE r'\S'"
    )
    overrides = (
        {"n_chars": "if(removed_lines = 0, row.n_chars, length(text))"}
        if "n_chars" in docs.columns
        else {}
    )
    return unpack_rows(deduped_df, text="text", **overrides)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null and empty texts never match and are always kept, and long texts are not truncated. Exactly one
    row is kept per cluster, even if ids are duplicated or null.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Upsampled copies keep their id.

    Null is treated as a separate source, null and empty texts have zero words, and long texts are counted in full.
    Identical rows are sampled the same number of times, and ties in size are broken by a seeded hash.
    """
    return unpack_rows(
        mix_sources(pack_except_text(docs, "doc_id", "source"), MIXTURE), text="text"
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, the token count, and the SHA-256 of the decoded tokens.

    Null and empty texts produce no tokens, long texts are not truncated, and the row count is preserved. Existing
    ``token_ids``, ``n_tokens`` and ``decoded_sha256`` columns are overwritten.
    """
    use_small_batches(spark)
    vocab = vocabulary()
    round_trip_df = decode(encode(pack_except_text(docs), vocab), vocab)
    return unpack_rows(
        round_trip_df,
        token_ids="token_ids",
        n_tokens="bigint(size(token_ids))",
        decoded_sha256="sha2(decoded, 256)",
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_to_target_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the materialized, tokenized corpus."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
