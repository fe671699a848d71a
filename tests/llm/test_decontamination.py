import random
import re
from unittest.mock import patch

import pytest

from barriometer.llm import decontamination
from barriometer.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
)

BENCHMARK_ITEMS = [
    *(
        (item_id, generate_text(f"item {item_id}", 8 + 3 * item_id))
        for item_id in range(25)
    ),
    (30, "Which planet?"),
    (30, "Which planet?"),
    (None, generate_text("no id", 30)),
    (31, None),
    (32, "..."),
]


def documents():
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        words = mutate_text(BENCHMARK_ITEMS[doc_id % 25][1], doc_id, doc_id % 4).split()
        passage = ", ".join(
            words[: rng.randint(len(words) // 3, len(words) + 8)]
        ).upper()
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.choice([0, 40, 900]))} {passage}.\n{generate_text(-doc_id, doc_id % 7)}",
            )
        )
    return [
        *rows,
        (300, "So which planet is it"),
        (301, "planet which"),
        (302, BENCHMARK_ITEMS[0][1]),
        *make_edge_case_rows(),
    ]


def brute_force(rows, threshold):
    def get_shingles(text, width):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    widths = {
        text: max(width for width in range(6) if get_shingles(text, width))
        for _, text in BENCHMARK_ITEMS
    }
    items = [
        (item_id, widths[text], get_shingles(text, widths[text]))
        for item_id, text in set(BENCHMARK_ITEMS)
    ]
    for doc_id, text in set(rows):
        doc_shingles = {width: get_shingles(text, width) for width in (2, 5)}
        for item_id, width, item_shingles in items:
            if width and (
                overlap := len(item_shingles & doc_shingles[width])
            ) >= threshold * len(item_shingles):
                yield doc_id, item_id, overlap, len(item_shingles), overlap / len(
                    item_shingles
                ), text


@pytest.mark.parametrize("threshold", [0.25, 0.5, 1])
def test_find_benchmark_items_matches_brute_force(spark, threshold):
    rows = documents()
    benchmark = table(spark, BENCHMARK_ITEMS, ("item_id", "text"))
    matches = find_benchmark_items(
        table(spark, rows + rows[:30]), benchmark, threshold=threshold
    ).collect()
    assert sort_rows(matches) == sort_rows(
        match[:5] for match in brute_force(rows, threshold)
    )
    assert 10 < len(matches) < len(rows)


def test_keeps_clean_rows_sharing_id_with_contaminated_row(spark, set_limits):
    set_limits(broadcast_bytes=0)
    rows = [*documents(), (302, "clean")]
    contaminated = {(match[0], match[-1]) for match in brute_force(rows, 0.5)}
    docs = table(spark, rows)
    result = drop_contaminated(docs, table(spark, BENCHMARK_ITEMS, ("item_id", "text")))
    assert result.columns == docs.columns
    assert sort_rows(row[:2] for row in result.collect()) == sort_rows(
        row for row in rows if row not in contaminated
    )


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(item_id, generate_text(f"item {item_id}", 40)) for item_id in range(4000)]
    docs = table(
        spark,
        [(1, "\n".join(text for _, text in items)), (2, generate_text("clean", 200))],
    )
    matches = find_benchmark_items(
        docs, table(spark, items, ("item_id", "text"))
    ).collect()
    assert sort_rows(matches) == sort_rows(
        (1, item_id, 36, 36, 1.0) for item_id, _ in items
    )


def test_shared_instruction_prefix_generates_no_false_positive_candidates(spark):
    instruction = generate_text("instruction", 15)
    items = [
        *(
            (item_id, f"{instruction} {generate_text(f'item {item_id}', 30)}")
            for item_id in range(100)
        ),
        (100, instruction),
    ]
    rows = [
        *(
            (doc_id, f"{generate_text(doc_id, 50)} {instruction}")
            for doc_id in range(60)
        ),
        (60, items[7][1]),
    ]
    with patch.object(
        decontamination, "_verified", wraps=decontamination._verified
    ) as verify_spy:
        matches = find_benchmark_items(
            table(spark, rows), table(spark, items, ("item_id", "text"))
        ).collect()
    assert sort_rows(row[:2] for row in matches) == sort_rows(
        [*((doc_id, 100) for doc_id in range(61)), (60, 7)]
    )
    assert verify_spy.call_args.args[0].count() == len(matches)
