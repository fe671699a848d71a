import json
import os
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barriometer.llm import bpe
from barriometer.llm.kernels import pieces
from barriometer.llm.kernels.backtracking import BacktrackingEncoder
from tests.llm.corpus import make_edge_case_rows, sort_rows, table

FRAGMENTS = [
    *" \n\t.,'!<é漢😀  \x85\x1c՘\0",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "Ab",
    "42",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(bpe.read_tokenizer())


@pytest.fixture(scope="module")
def backtracking():
    return BacktrackingEncoder(json.loads(bpe.read_tokenizer()))


@settings(deadline=None, max_examples=300)
@given(st.one_of(st.text(), st.text("aeinst"), st.text("=-. 0")))
def test_encode_matches_reference_tokenizer_on_arbitrary_text(
    library, backtracking, text
):
    assert (
        backtracking.encode(text) == library.encode(text, add_special_tokens=False).ids
    )


def test_encode_matches_reference_tokenizer_on_full_vocabulary(library, backtracking):
    texts = library.decode_batch(
        [[token] for token in range(library.get_vocab_size())],
        skip_special_tokens=False,
    )
    assert list(map(backtracking.encode, texts)) == [
        encoding.ids for encoding in library.encode_batch_fast(texts)
    ]


def test_encode_scales_linearly_with_word_length(backtracking, monkeypatch):
    calls = Counter()
    is_compatible = backtracking._is_compatible
    for size in (10_000, 40_000, 160_000):
        monkeypatch.setattr(
            backtracking,
            "_is_compatible",
            lambda *pair: calls.update([size]) or is_compatible(*pair),
        )
        backtracking.encode("".join(random.Random(0).choices("aaab", k=size)))
    assert all(
        current < 4.5 * previous for previous, current in pairwise(calls.values())
    )


def test_cache_eviction_does_not_change_token_ids(library, backtracking, monkeypatch):
    monkeypatch.setattr(pieces, "_CACHE_BYTES", 600)
    encoder = pieces.PieceEncoder(backtracking.encode, backtracking.encode_word, [])
    rng = random.Random(0)
    for _ in range(20):
        texts = ["".join(rng.choices(FRAGMENTS[:-1], k=40)) for _ in range(9)]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            library.encode(text).ids for text in texts
        ]


def test_encode_decode_round_trip(spark, library, many_pieces):
    rng = random.Random(0)
    rows = [
        *(
            (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 14)))
            for doc_id in range(4000)
        ),
        *make_edge_case_rows(),
    ]
    expected = [
        (i, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for i, text in rows
    ]
    assert sort_rows(bpe.decode(bpe.encode(table(spark, rows))).collect()) == sort_rows(
        expected
    )


def test_decode_matches_reference_tokenizer_on_invalid_ids(spark, library):
    partial_char_ids = library.encode("😀").ids[:1]
    token_id_lists = [None, [], [None, -4, 10**6, 50256], [*partial_char_ids, 262]]
    encoded = spark.createDataFrame(
        pa.table({"doc_id": range(4), "token_ids": token_id_lists})
    )
    expected = ["", "", "<|endoftext|>", library.decode(token_id_lists[3])]
    assert [
        row.text for row in bpe.decode(encoded).orderBy("doc_id").collect()
    ] == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            table(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
