"""Tokenise a chunk of texts by splitting them into pieces and encoding each distinct piece once."""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barriometer.llm.kernels.arrays import as_binary, as_lists, to_bytes_and_offsets

_CACHE_BYTES = 32 << 20
_IDS = pa.list_(pa.int32())

# A byte-level vocabulary maps these bytes to their own code points. The rest map, in order, to code points from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_SPELLINGS = "".join(
    chr(byte if byte in _PRINTABLE else 256 + _OTHERS.index(byte))
    for byte in range(256)
)

_SPACE, _STOP, _LETTER, _WORD_START = 1, 2, 4, 8


def _byte_classes() -> bytes:
    classes = np.zeros(256, np.uint8)
    classes[ord(" ")] = _SPACE
    classes[list(b" \n,.;:!?")] |= _STOP
    classes[list(ascii_letters.encode())] = _LETTER | _WORD_START
    # In UTF-8, non-ASCII whitespace starts with one of the lead bytes C2, E1, E2 or E3.
    classes[0xC3:0xE1] = classes[0xE4:] = _WORD_START
    return classes.tobytes()


_CLASSES = _byte_classes()


def is_plain_byte_level(config: Mapping[str, Any]) -> bool:
    """Return whether a tokenizer config uses the standard byte-level regex, with no normalizer or prefix space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return is_standard and not config.get("normalizer")


class PieceEncoder:
    """Splits texts at guaranteed byte-level pre-tokenizer boundaries and keeps each piece's token ids in an LRU cache.

    ``encode_text`` encodes any string. ``encode_word`` encodes a single word in its byte-level representation, which
    lets most pieces skip the pre-tokenizer regex. Texts containing any of the ``added_tokens`` are not split.
    """

    def __init__(
        self,
        encode_text: Callable[[str], list[int]],
        encode_word: Callable[[str], list[int]],
        added_tokens: Sequence[str],
    ) -> None:
        self._encode_text = encode_text
        self._encode_word = encode_word
        self._added = "|".join(map(re.escape, added_tokens))
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS)
        self._last_used = np.empty(0, np.int32)
        self._clock = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = to_bytes_and_offsets(texts)
        bounds = self._bounds(texts, data, offsets)
        pieces = as_binary(data, bounds).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        return as_lists(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _bounds(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return piece offsets, splitting at a space before a word and at a space or other delimiter after a letter."""
        classes = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8)
        previous = classes[:-2]
        current = classes[1:-1]
        following = classes[2:]
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-2] = (current & _SPACE > 0) & (following & _WORD_START > 0) | (
            current & _STOP > 0
        ) & (previous & _LETTER > 0)
        if self._added:
            for row in np.flatnonzero(pc.match_substring_regex(texts, self._added)):
                is_start[offsets[row] : offsets[row + 1]] = False
        is_start[offsets] = True
        return np.flatnonzero(is_start)

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        self._clock += 1
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]], self._last_used[hits] = hits, self._clock
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(pieces.take(misses))
        ids = self._ids.take(cache_indices)
        while self._pieces.nbytes + self._ids.nbytes > _CACHE_BYTES:
            most_recent = np.argsort(-self._last_used, kind="stable")[
                : len(self._pieces) // 2
            ]
            self._pieces, self._ids = self._pieces.take(most_recent), self._ids.take(
                most_recent
            )
            self._last_used = self._last_used[most_recent]
        return ids

    def _remember(self, pieces: pa.BinaryArray) -> None:
        strings, (data, offsets) = pieces.cast(pa.string()), to_bytes_and_offsets(
            pieces
        )
        word_mask = pc.match_substring_regex(strings, r"\A ?\pL+\z")
        if self._added:
            word_mask = pc.and_not(
                word_mask, pc.match_substring_regex(strings, self._added)
            )
        raw, (byte_level_text, _) = data.tobytes(), codecs.charmap_decode(
            data, "strict", BYTE_SPELLINGS
        )
        ids, id_offsets = [], [0]
        for (start, end), is_word in zip(
            pairwise(offsets.tolist()), np.asarray(word_mask).tolist()
        ):
            ids += (
                self._encode_word(byte_level_text[start:end])
                if is_word
                else self._encode_text(raw[start:end].decode())
            )
            id_offsets.append(len(ids))
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids = pa.concat_arrays(
            [self._ids, as_lists(np.array(ids, np.int32), id_offsets)]
        )
        self._last_used = np.append(
            self._last_used, np.full(len(pieces), self._clock, np.int32)
        )
