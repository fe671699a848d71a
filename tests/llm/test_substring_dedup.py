import random
from collections import Counter
from itertools import compress, groupby

import pyarrow as pa
import pytest

from barriometer.llm.substring_dedup import PROBES_PER_CORE, remove_repeated_substrings
from barriometer.llm.suffix_array import with_suffix_ranks
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    table,
)


def documents(length):
    """Generate periodic texts and texts with repeats just below, at and above `length` in varied contexts."""
    rng = random.Random(length)
    source = generate_text("source", 3 * length).replace("w1", "é")
    texts = []
    for i in range(160):
        start, size = rng.randrange(len(source)), length + rng.choice(
            [-30, -2, -1, 0, 1, 2, 9, length]
        )
        texts.append(
            f"{generate_text(i, i % 3 * 20)}{source[start : start + size]}{generate_text(-i, i % 4 * 9)}"
        )
    for size in range(length - 3, length + 3):
        texts += [
            f"{delimiter}{generate_text(size, length)[:size]}{delimiter}"
            for delimiter in "<>"
        ]
        texts += [
            chr(65 + size % 26) * size,
            f"{size}:" + (f"ab{size}" * length)[: size + 5],
        ]
    texts += [
        mutate_text(generate_text("hot", length // 2), i, i % 3) for i in range(60)
    ]
    texts += ["".join(rng.choices("ab", k=4 * length)) for _ in range(20)]
    texts += [
        "la " * 4000,
        "".join(
            f"{word} " * rng.randrange(length // 3)
            for word in generate_text(0, 40, 5).split()
        ),
    ]
    return [
        *enumerate(
            [
                *texts,
                f"{generate_text('self', length)}|{generate_text('self', length // 3)}",
            ]
        ),
        *make_edge_case_rows(),
    ]


def brute_force(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[pos : pos + length]
        for _, data in encoded
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in encoded:
        keep_mask = bytearray([1]) * len(data)
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                keep_mask[pos : pos + length] = bytes(length)
        removed_runs = [
            list(run)
            for is_kept, run in groupby(range(len(data)), keep_mask.__getitem__)
            if not is_kept
        ]
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in removed_runs], bytes(
            compress(data, keep_mask)
        )


def removed(docs_df, length, depth):
    result = remove_repeated_substrings(docs_df, length, depth).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


def test_spans_match_brute_force(spark):
    rows = documents(400)
    assert removed(table(spark, rows), 400, 27) == sort_rows(brute_force(rows, 400))


def test_spans_are_independent_of_depth_batching_and_core_splitting(
    spark, settings, many_pieces
):
    settings({PROBES_PER_CORE: 3})
    rows = documents(40)
    assert removed(table(spark, rows), 40, 4) == sort_rows(brute_force(rows, 40))


def test_suffixes_are_sorted_to_given_depth(spark, many_pieces):
    rng, depth = random.Random(3), 20
    strings = [
        rng.choices([-5, 2**62, None], [60, 8, 1], k=rng.randrange(90))
        for _ in range(30)
    ] + [[7] * 70]
    non_null_symbols = [
        (row, pos, s)
        for row, string in enumerate(strings)
        for pos, s in enumerate(string)
        if s is not None
    ]
    symbols_df = spark.createDataFrame(
        pa.table(list(zip(*non_null_symbols)), ["row", "pos", "symbol"])
    )
    ranked = sorted(
        with_suffix_ranks(symbols_df, depth).collect(), key=lambda suffix: suffix.rank
    )
    padded = (
        [*strings[suffix.row][suffix.pos : suffix.pos + depth], None]
        for suffix in ranked
    )
    prefixes = [prefix[: prefix.index(None)] for prefix in padded]
    assert len(prefixes) == len(non_null_symbols)
    assert prefixes == sorted(prefixes)


def test_rejects_windows_too_short_for_phrases(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(table(spark, []), length=5)
