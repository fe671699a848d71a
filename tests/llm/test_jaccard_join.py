import random
from fractions import Fraction
from itertools import combinations

import pytest

from barriometer.llm.jaccard_join import (
    BLOCK_BYTES,
    LONG_POSTING_LIST_SIZE,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
)


def documents():
    """Generate near-threshold pairs and chains, one large cluster, and texts dominated by a shared passage."""
    rng, texts = random.Random(1), []
    for seed in range(120):
        text = generate_text(seed, rng.choice([3, 8, 20, 45, 90, 140, 400]))
        words = text.split()
        mutated = mutate_text(text, seed, round(len(words) * rng.uniform(0, 0.035)))
        texts += [
            text,
            mutated,
            " ".join(
                mutated.split()[: round(len(words) * rng.uniform(0.78, 1))]
            ).upper(),
        ]
    texts += [
        mutate_text(generate_text("hot", 100), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(-seed, 4 + seed % 16)}"
        for seed in range(100)
    ]
    texts += [generate_text(seed, 14, vocabulary=2) for seed in range(60)] + [
        "same words\tonly  spaced"
    ] * 40
    rng.shuffle(texts)
    return [*enumerate(texts), (5000, "same words only spaced"), *make_edge_case_rows()]


def brute_force(rows, width, threshold):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id]) for doc_id, shingles in shingle_sets
    ]


@pytest.mark.parametrize(
    "width, threshold, limits",
    [
        (3, 0.9, {}),
        (3, 0.9, {LONG_POSTING_LIST_SIZE: 0, BLOCK_BYTES: 9000}),
        (5, 0.8, {LONG_POSTING_LIST_SIZE: 3}),
        (1, 1, {}),
    ],
    ids=["default", "deletions and blocks everywhere", "mixed", "equal sets"],
)
def test_components_match_brute_force(spark, settings, width, threshold, limits):
    settings(limits)
    rows = documents()
    result = near_duplicate_components(table(spark, rows), width, threshold).collect()
    assert sort_rows(result) == sort_rows(brute_force(rows, width, threshold))


def test_keeps_one_document_per_component(spark):
    text_8_shingles = generate_text("tie", 12)
    text_10_shingles = generate_text("tie", 14)
    rows = [
        (3, text_8_shingles),
        (2, text_10_shingles),
        (1, generate_text("tie", 11)),
        (4, generate_text("tie", 17)),
        (5, generate_text("other", 50)),
        *make_edge_case_rows(),
    ]
    docs = table(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sort_rows(row[:2] for row in deduped.collect()) == sort_rows(
        set(rows) - {(2, text_10_shingles), (3, text_8_shingles), (900_006, "ONE")}
    )
