import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from barriometer.llm.bpe import read_tokenizer
from barriometer.llm.kernels.arrays import pack_varints, unpack_varints
from barriometer.llm.kernels.rans import RansCoder, quantise
from barriometer.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import make_edge_case_rows, sort_rows, generate_text, table


@settings(deadline=None, max_examples=25)
@given(st.integers(0, 5000), st.sampled_from([1, 2, 300, 70_000]), st.floats(1.05, 4))
def test_rans_round_trip(num_tokens, vocab_size, skew):
    block = np.random.default_rng(num_tokens).zipf(skew, num_tokens) % vocab_size
    coder = RansCoder(quantise(np.bincount(block, minlength=1)))
    assert np.array_equal(coder.decode(*coder.encode(block), num_tokens), block)


def test_rans_encoded_size_is_close_to_entropy():
    block = np.random.default_rng(0).zipf(1.2, 400_000) % 50_000
    counts = np.bincount(block)
    states, words = RansCoder(quantise(counts)).encode(block)
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * -np.log2(counts[block] / len(block)).sum()
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_varint_round_trip(rows):
    values = np.array(sum(rows, []), np.int64)
    offsets = np.cumsum([0, *map(len, rows)])
    assert all(
        map(
            np.array_equal,
            unpack_varints(pack_varints(values, offsets)),
            (values, offsets),
        )
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, many_pieces, name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = [
        *(
            (7 * n % 601, f"{generate_text(n, n % 40)} \n <|endoftext|>"[: 3 * n])
            for n in range(600)
        ),
        *make_edge_case_rows(),
    ]
    write_token_files(table(spark, rows), str(tmp_path), tokenizer_path, end_id=3)
    result = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_path))
    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 3])
        for i, text in rows
    ]
    assert sort_rows(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result
    ) == sort_rows(expected)
    assert [row.doc_id for row in result] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in result] == np.cumsum(
        [0, *(row.n_tokens for row in result)]
    )[:-1].tolist()


def test_corrupted_token_file_fails_checksum(spark, tmp_path):
    write_token_files(table(spark, [(1, generate_text(1, 500))]), str(tmp_path))
    (token_file,) = tmp_path.glob("*/tokens-*.rans")
    # Flip one bit to simulate file corruption.
    content = bytearray(token_file.read_bytes())
    content[100] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
