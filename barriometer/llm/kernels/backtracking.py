"""Byte-pair encoding in linear time, without replaying the merges.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is the encoding of its own
text (van Antwerpen and Neubeck, "So many tokens, so little time", 2024). The encoder therefore picks the longest token
compatible with the previous one and backtracks when there is none. It backtracks from each position at most once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from typing import Any

import ahocorasick
from tokenizers.pre_tokenizers import ByteLevel

_PAIR_TABLE_SIZE = 1 << 18


class BacktrackingEncoder:
    """Byte-level BPE encoder built from the vocabulary, merges and added tokens of a tokenizer file."""

    def __init__(self, spec: Mapping[str, Any]) -> None:
        vocabulary = spec["model"]["vocab"]
        self._count = max(vocabulary.values()) + 1
        self._rank, self._parts = [-1] * self._count, [(-1, -1)] * self._count
        self._merges: dict[int, int] = {}
        self._pair_table: dict[int, bool] = {}
        reachable = self._read_merges(vocabulary, spec["model"]["merges"])

        self._size, self._shorter = [0] * self._count, [-1] * self._count
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_text, token in reachable.items():
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), -1
            )
            self._size[token] = len(token_text)
            self._automaton.add_word(token_text, token)
        self._automaton.make_automaton()

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        # Pre-tokenize with the library that defines the file format, so both classify Unicode letters the same way.
        self._words = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids. Literal occurrences of an added token map to that token's id."""
        ids = []
        for part in self._around_added(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for word, _ in self._words(part):
                    ids += self.encode_word(word)
        return ids

    def encode_word(self, word: str) -> list[int]:
        """Encode a single word, given in its byte-level representation, as token ids."""
        token_lengths = self._size
        prefix_tokens = self._shorter
        longest_match = [0] * len(word)
        for last_index, token in self._automaton.iter(word):
            longest_match[last_index + 1 - token_lengths[token]] = token
        tokens = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while True:
            end = position + token_lengths[token]
            if end not in dead_ends and (
                not tokens or self._is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                if end == len(word):
                    return tokens
                position, token = end, longest_match[end]
            elif prefix_tokens[token] >= 0:
                token = prefix_tokens[token]
            else:
                dead_ends.add(position)
                token = tokens.pop()
                position -= token_lengths[token]

    def _is_compatible(self, left: int, right: int) -> bool:
        """Check whether two tokens can be adjacent. Only recent pairs are cached, as there are billions in total."""
        pair_key = left * self._count + right
        compatible = self._pair_table.get(pair_key)
        if compatible is None:
            if len(self._pair_table) >= _PAIR_TABLE_SIZE:
                self._pair_table.clear()
            compatible = self._pair_table[pair_key] = self._stay_apart(left, right)
        return compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing adjacent merges in reverse order."""
        rank, rank_limit = self._rank, math.inf
        while self._merges.get(left * self._count + right, math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._parts[left][1]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _read_merges(
        self, vocabulary: Mapping[str, int], merges: list
    ) -> dict[str, int]:
        """Record the merge that produces each token, and return the tokens that can appear in an encoding."""
        reachable = {
            token_text: token
            for token_text, token in vocabulary.items()
            if len(token_text) == 1
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right])
            ):
                token = reachable[left + right] = vocabulary[left + right]
                self._rank[token], self._parts[token] = rank, (
                    reachable[left],
                    reachable[right],
                )
                self._merges[reachable[left] * self._count + reachable[right]] = rank
        return reachable
