"""Split a chunk of texts into dictionary-encoded words, so that downstream steps process each distinct word once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barriometer.llm.kernels.arrays import sizes_to_offsets, concat_ranges


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, token ``indices`` into them, and per-text ``offsets``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_lowercase_words(texts: pa.Array, separator: str) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and the ``separator`` regex."""
    tokens = split_on_whitespace(texts)
    parts = _dictionary_encode(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), separator)
    )
    sizes = np.diff(parts.offsets)[tokens.indices]
    indices = parts.indices[concat_ranges(parts.offsets[tokens.indices], sizes)]
    return TokenizedTexts(
        parts.distinct, indices, sizes_to_offsets(sizes)[tokens.offsets]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def _dictionary_encode(word_lists: pa.ListArray) -> TokenizedTexts:
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )
