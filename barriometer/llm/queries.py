"""Jobs that run each text operator over a corpus directory, returning digests in place of large outputs.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barriometer.llm import bpe
from barriometer.llm.decontamination import find_benchmark_items
from barriometer.llm.exact_dedup import index_documents
from barriometer.llm.html_extraction import extract_main_text
from barriometer.llm.jaccard_join import near_duplicate_components
from barriometer.llm.language_id import identify_language, train_language_model
from barriometer.llm.lm_scoring import cross_entropy_difference
from barriometer.llm.sharding import assign_shards, build_uniform_tree, shard_number
from barriometer.llm.substring_dedup import remove_repeated_substrings
from barriometer.llm.tables import join_lookup, read, select_texts
from barriometer.llm.token_files import read_token_files, write_token_files
from barriometer.runtime import run_folder

_HELD_OUT = "crc32(binary(string(doc_id))) % 3 <=> 1"


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high quality as the target. Lower is better."""
    docs = select_texts(read(spark, corpus, "documents"))
    positive_labels = (
        read(spark, corpus, "labels")
        .where("quality = 1")
        .selectExpr("doc_id", "true AS is_good")
        .distinct()
    )
    return cross_entropy_difference(
        join_lookup(docs, positive_labels, ["doc_id"], "left"), F.col("is_good")
    )


def shard_placement(spark: SparkSession, corpus: str, shards: int = 24) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment if one more shard were added."""
    digests = select_texts(read(spark, corpus, "documents")).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(binary(text)) AS text_crc32",
        "'key' AS law",
    )
    return assign_shards(digests, build_uniform_tree(shards)).withColumn(
        "grown_shard", shard_number(build_uniform_tree(shards + 1))
    )


def repeated_substrings(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes, and return per-document counts and a digest of the remaining text."""
    return remove_repeated_substrings(
        read(spark, corpus, "documents"), length=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read(spark, corpus, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def bpe_round_trip(
    spark: SparkSession, corpus: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, plus digests of its token ids (32-bit little-endian) and decoded text."""
    return bpe.round_trip(
        read(spark, corpus, "documents"), tokenizer, packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language. One third, selected by a checksum of the id, is ``held_out`` from training."""
    docs = read(spark, corpus, "documents").withColumn("held_out", F.expr(_HELD_OUT))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def token_file_round_trip(
    spark: SparkSession,
    corpus: str,
    dataset: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    dataset = dataset or run_folder(spark, "tokens")
    write_token_files(read(spark, corpus, "documents"), dataset, tokenizer, end_id=0)
    return read_token_files(spark, dataset).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return near_duplicate_components(
        read(spark, corpus, "documents"), width=3, threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains at least half of the item."""
    return find_benchmark_items(
        read(spark, corpus, "documents"), read(spark, corpus, "benchmark")
    )


def exact_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains the document."""
    return index_documents(read(spark, corpus, "documents")).groups().drop("key")
