import hashlib
import zlib
from functools import partial

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barriometer.llm import queries, reference_sql
from barriometer.llm.bpe import read_tokenizer
from barriometer.runtime import run_concurrently
from tests.llm.corpus import sort_rows

SCHEMAS = {
    "quality_scores": "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double",
    "shard_placement": (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    ),
    "repeated_substrings": "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    "page_texts": "page_id bigint, url string, text string, n_chars bigint",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "token_file_round_trip": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "similar_documents": "doc_id bigint, n_shingles bigint, component_id bigint",
    "benchmark_leaks": "doc_id bigint, item_id bigint, n_shared bigint, n_shingles bigint, containment double",
    "exact_copies": "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
}


def test_empty_input_returns_no_rows_with_expected_schema(spark, data_dir, tmp_path):
    for filename in (
        "documents.parquet",
        "labels.parquet",
        "benchmark.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(data_dir / "sf0.001" / filename).empty_table(),
            tmp_path / filename,
        )

    def run_query(name):
        result_df = getattr(queries, name)(spark, str(tmp_path))
        return name, ", ".join(map(" ".join, result_df.dtypes)), result_df.collect()

    results = run_concurrently(spark, *(partial(run_query, name) for name in SCHEMAS))
    assert results == [(name, schema, []) for name, schema in SCHEMAS.items()]


@pytest.mark.parametrize("name", ["exact_copies", "benchmark_leaks"])
def test_results_match_reference_sql(spark, data_dir, name):
    input_dir = data_dir / "sf0.01"
    with duckdb.connect() as conn:
        for view in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {view} AS FROM '{input_dir}/{view}.parquet'")
        expected = conn.execute(getattr(reference_sql, name.upper())).fetchall()
    assert expected and sort_rows(
        getattr(queries, name)(spark, str(input_dir)).collect()
    ) == sort_rows(expected)


def test_token_digests_match_reference_tokenizer(spark, data_dir):
    input_dir = data_dir / "sf0.001"
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected_bpe_rows = []
    expected_file_rows = []
    offset = 0
    for row in (
        pq.read_table(input_dir / "documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), row["text"].encode())
        )
        expected_bpe_rows.append((row["doc_id"], len(ids), *digests))
        expected_file_rows.append(
            (
                row["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 0], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert sort_rows(
        queries.bpe_round_trip(spark, str(input_dir)).collect()
    ) == sort_rows(expected_bpe_rows)
    assert sort_rows(
        queries.token_file_round_trip(spark, str(input_dir)).collect()
    ) == sort_rows(expected_file_rows)
