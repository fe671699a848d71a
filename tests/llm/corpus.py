"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMN_NAMES = "row row_key key bucket slot shard score label pivot count words hash part verdict position a.b".split()


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id=900_000):
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    duplicate_text = generate_text("twice", 120)
    texts = [
        None,
        None,
        "",
        " \t\n ",
        "123 ... 456",
        "one",
        "ONE",
        "Ünï 漢字 😀 x",
        generate_text("long", 30_000),
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 21, generate_text("first of an id", 30)),
        (first_id + 21, generate_text("second of an id", 30)),
        (None, generate_text("no id", 30)),
        (None, None),
        (-(2**63), "the least id"),
    ]


def table(spark, rows, columns=("doc_id", "text"), add_conflicting_columns=True):
    """Build a DataFrame from (ID, *strings) rows, optionally adding columns that collide with intermediate names."""
    arrays = [
        pa.array([row[i] for row in rows], pa.string() if i else pa.int64())
        for i in range(len(columns))
    ]
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES if add_conflicting_columns else [],
        pa.array(["extra"] * len(rows), pa.string()),
    )
    return spark.createDataFrame(
        pa.table({**dict(zip(columns, arrays)), **extra_columns})
    )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
