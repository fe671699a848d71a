import math
from collections import Counter

import pytest

from barriometer.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_language_model,
)
from barriometer.llm.queries import document_languages
from tests.llm.corpus import make_edge_case_rows, table

# Synthetic sentences written for these tests.
TRAINING_TEXTS = {
    "de": "die Katze und der Hund schlafen zwischen schönen Häusern an der Straße",
    "en": "the cat and the dog are sleeping through the night in an old house",
    "ru": "кошка и собака спят в старом доме",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((0, text, lang) for lang, text in TRAINING_TEXTS.items()),
        (1, None, "fr"),
        (2, "sans langue", None),
    ]
    return train_language_model(table(spark, rows * 2, ("doc_id", "text", "lang")))


def brute_force(text):
    def get_features(word, length):
        return (
            [
                f" {word} "[start : start + length]
                for start in range(len(word) + 3 - length)
            ]
            if length
            else [word]
        )

    costs = Counter(dict.fromkeys(TRAINING_TEXTS, 0.0))
    words = text.lower().split()
    for word in words:
        for length in (0, 6, 5, 4, 3, 2, 1):
            lang_counts = {
                k: Counter(
                    f for w in v.lower().split() for f in get_features(w, length)
                )
                for k, v in TRAINING_TEXTS.items()
            }
            oov_prob = 0.1 / max(counts.total() for counts in lang_counts.values())
            if known := [
                f
                for f in get_features(word, length)
                if any(f in counts for counts in lang_counts.values())
            ]:
                for lang, counts in lang_counts.items():
                    costs[lang] -= sum(
                        math.log(counts[f] / counts.total() or oov_prob) for f in known
                    ) / len(known)
                break
    best = min(costs, key=costs.get)
    return best, 1 / sum(
        math.exp((costs[best] - cost) * min(1, 8 / len(words)))
        for cost in costs.values()
    )


def test_known_words_and_backoff_match_brute_force(spark, model):
    texts = [
        "THE",
        "an",
        "schlafenden",
        "thing",
        "домик",
        "der dog",
        "zz",
        "an old Katze und " * 5,
    ]
    result = (
        identify_language(table(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in result] == [
        pytest.approx(brute_force(text)) for text in texts
    ]
    assert [row.lang_pred for row in result[2:5]] == ["de", "en", "ru"]


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_language(table(spark, make_edge_case_rows()), model).collect()
    assert len(result) == len(make_edge_case_rows())
    for row in result:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (not any(map(str.isalpha, row.text or "")))
        )


def test_drops_unidentified_rows_and_preserves_columns(spark, model):
    docs = table(
        spark,
        [(1, "the dog"), (2, "漢字 漢字"), (3, "12!"), (4, None), (None, "der Hund")],
    )
    assert (
        drop_unidentified(docs, model).orderBy("doc_id").collect()
        == docs.collect()[::-4]
    )


def test_sample_chars_limits_model_size(spark):
    rows = [
        (n, f"{'abcdefgh'[n % 8] * (1 + n % 50)} " * 99, "xy"[n % 2])
        for n in range(400)
    ]
    rows.append((400, "lone " * 400_000, "z"))
    model = train_language_model(
        table(spark, rows, ("doc_id", "text", "lang")), sample_chars=20_000
    )
    assert model.languages == ["x", "y", "z"]
    assert len(model.features[0].spellings) < 40


def test_accuracy_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions = document_languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    total, correct = (
        predictions.where("held_out")
        .selectExpr("count(1)", "count_if(lang_pred = lang)")
        .first()
    )
    assert total > 250 and correct >= 0.98 * total
