import hashlib
from collections import defaultdict

import pytest

from barriometer.llm.exact_dedup import HashIndex, drop_exact_copies
from tests.llm.corpus import make_edge_case_rows, sort_rows, generate_text, table

ROWS = [
    *((doc_id, generate_text(doc_id % 90, 12)) for doc_id in range(150)),
    *((doc_id, "Hot Copy" if doc_id % 2 else "hot copy") for doc_id in range(200, 300)),
    (400, "École"),
    (401, "école"),
    (402, "ÉCOLE"),
    (403, "hot copy "),
    *make_edge_case_rows(),
]


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        yield from (
            (i, ids[0], len(ids), rank == 0, hashlib.sha256(text).hexdigest())
            for rank, i in enumerate(ids)
        )


def groups(index):
    return sort_rows(index.groups().drop("key").collect())


def test_hash_collisions_are_resolved_by_chaining_and_byte_comparison(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2048, key_bits=4).insert(
        table(spark, ROWS)
    )
    assert groups(index) == sort_rows(brute_force(ROWS))
    assert index.entries().where("chain > 2").count()


def test_insert_doubles_directory_and_rewrites_only_affected_buckets(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=4096)
    slots = []
    for batch in (ROWS[:10], ROWS[10:], [(500, "HOT COPY")]):
        slots.append(index.insert(table(spark, batch)).directory().table.collect())
    assert groups(index) == sort_rows(brute_force([*ROWS, (500, "HOT COPY")]))
    assert len(slots[0]) == 1 and len(slots[1]) in (8, 16, 32, 64)
    assert all(
        row.slot >> (row.slot.bit_length() - row.bucket.bit_length()) == row.bucket
        for row in slots[2]
    )
    assert len({row[1:] for row in slots[1]} - {row[1:] for row in slots[2]}) == 1
    assert index.entries().selectExpr("max(size(members))").first()[0] < 40


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_unseen_rows_excludes_already_indexed_texts(
    spark, tmp_path, set_limits, broadcast_bytes
):
    index = HashIndex(spark, str(tmp_path), key_bits=2)
    first_batch = table(spark, ROWS)
    unseen = index.unseen_rows(first_batch)
    index.insert(unseen)
    assert sort_rows(unseen.collect()) == sort_rows(first_batch.collect())
    set_limits(broadcast_bytes=broadcast_bytes)
    new_rows = [(500, "new"), (500, "new"), (None, "hot  copy")]
    second_batch = table(
        spark, [*new_rows, (501, "HOT COPY"), (502, None), (503, "éCOLE")]
    )
    assert sort_rows(index.unseen_rows(second_batch).collect()) == sort_rows(
        table(spark, new_rows).collect()
    )


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark, set_limits):
    set_limits(broadcast_bytes=0, rows_per_task=20)
    docs = table(spark, ROWS)
    deduped = drop_exact_copies(docs)
    assert deduped.columns == docs.columns
    expected = [(doc_id,) for doc_id, _, _, is_kept, _ in brute_force(ROWS) if is_kept]
    assert sort_rows(row[:1] for row in deduped.collect()) == sort_rows(expected)
