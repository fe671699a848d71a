"""Convert raw documents to token IDs: language filtering, exact and near deduplication, decontamination, encoding.

Each stage takes the session, the previous stage's output and the corpus folder. All stages but the last only filter
rows and preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barriometer.llm import bpe
from barriometer.llm.decontamination import drop_contaminated
from barriometer.llm.exact_dedup import drop_exact_copies
from barriometer.llm.jaccard_join import drop_near_duplicates
from barriometer.llm.language_id import drop_unidentified, train_language_model
from barriometer.llm.tables import read, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``lang`` and drop documents where no language is at least as likely as the rest combined.

    Texts that are null or have no letters are dropped. Unlabelled rows are classified like any other. If no row has
    a label, no languages are learned and the result is empty.
    """
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the highest ID. Null text is treated as empty."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows with no words or a null ID never match and are kept. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Rows with no words are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``token_ids``, decoded ``text`` and ``n_tokens`` per row. Null text is treated as empty."""
    return bpe.round_trip(docs).selectExpr("*", "bigint(size(token_ids)) AS n_tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet to shared storage and read back."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
