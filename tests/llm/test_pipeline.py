import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barriometer.llm.bpe import read_tokenizer
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
)

COLUMNS = ("doc_id", "text", "lang")


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(0, generate_text("item", 30))], ("item_id", "text")).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder):
    clean_rows = [
        (1, generate_text(1, 200)),
        (3, generate_text(2, 200).upper()),
        (4, generate_text(4, 200)),
    ]
    dirty_rows = [
        (2, generate_text(2, 200)),
        (5, mutate_text(generate_text(4, 200), 0, 1)),
        (6, f"{generate_text(6, 900)} {generate_text('item', 30)}"),
    ]
    rows = [
        (doc_id, text, None if doc_id == 1 else "xx")
        for doc_id, text in [*clean_rows, *dirty_rows, *make_edge_case_rows()]
    ]
    table(spark, rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    retained_edge_cases = {
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if any(map(str.isalpha, text or "")) and text != "one"
    }
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = [
        (i, ids := tokenizer.encode(text).ids, text, len(ids))
        for i, text in [*clean_rows, *retained_edge_cases]
    ]
    assert sort_rows(corpus_pipeline.run(spark, folder).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_on_empty_input(spark, folder, name, stage):
    docs_df = table(spark, [], COLUMNS)
    result_df = stage(spark, docs_df, folder)
    assert (result_df.dtypes, result_df.collect()) == (docs_df.dtypes, [])
