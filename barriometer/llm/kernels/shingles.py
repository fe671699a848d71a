"""Kernels that compute the sizes, partition signatures and exact overlaps of word shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barriometer.llm.kernels.arrays import (
    as_binary,
    to_bytes_and_offsets,
    is_run_start,
    mix64,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    text_chunks,
)
from barriometer.llm.kernels.words import (
    TokenizedTexts,
    hash_words,
    split_on_whitespace,
)

# A chunk has at most 2^16 rows, so a row index and a hash of this many bits pack into one sortable integer.
_HASH_BITS = 48


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def set_sizes(self, texts: pa.Array) -> pa.Array:
        """Count the distinct shingles in each text."""
        rows, shingles = self._numbered_shingles(texts)
        distinct = _distinct(_append_digits(shingles, rows, len(texts)))
        return pa.array(
            np.bincount(distinct % max(len(texts), 1), minlength=len(texts))
        )

    def signatures(self, docs: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return a signature ``key`` per segment of each set, and how many probe steps the set may skip (``spare``)."""
        return self._subsets(docs, steps=1)[0]

    def neighbourhoods(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Like :meth:`signatures`, with two steps per segment and keys for each subset's one-shingle ``deletions``."""
        for docs in text_chunks(batches):
            subsets, hashes, offsets = self._subsets(docs, steps=2)
            deletions = np.repeat(subsets["key"], np.diff(offsets)) - hashes
            yield pa.record_batch(
                {**subsets, "deletions": as_binary(deletions, offsets)}
            )

    def spanning_links(self, docs: pa.Table) -> pa.Table:
        """Return spanning forest edges ``a``, ``b`` between similar texts that share a ``tile`` and a posting list.

        Rows with the same component ``label``, whether on input or after a merge in this call, are not compared.
        """
        docs = docs.sort_by("tile")
        texts = docs["text"].combine_chunks().dictionary_encode()
        shingles, offsets = self._exact_sets(texts.dictionary)
        starts = offsets[texts.indices.to_numpy()]
        sizes = np.diff(offsets)[texts.indices.to_numpy()]
        doc_ids, tiles, labels = (
            docs[name].to_numpy().copy() for name in ("doc_id", "tile", "label")
        )
        index = _InvertedIndex(docs, tiles)
        in_row_set = np.zeros(shingles.max(initial=0) + 1, bool)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        edges = []
        for tile_start, tile_end in pairwise(
            [*np.flatnonzero(is_run_start(tiles)), len(tiles)]
        ):
            tile_labels = labels[tile_start:tile_end]
            for row in range(tile_start, tile_end):
                if (tile_labels == labels[row]).all():
                    break
                candidates = index.met_by(row, tile_start, tile_end)
                size = sizes[row]
                passes_size_filter = (
                    np.minimum(sizes[candidates], size) * denominator
                    >= np.maximum(sizes[candidates], size) * numerator
                )
                candidates = candidates[
                    passes_size_filter & (labels[candidates] != labels[row])
                ]
                if not len(candidates):
                    continue
                row_shingles = shingles[starts[row] : starts[row] + size]
                in_row_set[row_shingles] = True
                overlap = row_sums(
                    in_row_set[
                        shingles[concat_ranges(starts[candidates], sizes[candidates])]
                    ],
                    sizes_to_offsets(sizes[candidates]),
                )
                in_row_set[row_shingles] = False
                matches = candidates[
                    overlap * denominator
                    >= (size + sizes[candidates] - overlap) * numerator
                ]
                merged_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                edges += [
                    (doc_ids[row], match_id)
                    for match_id in doc_ids[matches[first_indices]]
                ]
                tile_labels[np.isin(tile_labels, merged_labels)] = labels[row]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    def _subsets(
        self, docs: pa.RecordBatch, steps: int
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the subsets, the shingle hashes that sum to their keys, and each subset's offset into those hashes.

        A set is partitioned for its own size band, and again for the band below if that may hold a similar set. A band
        has an eighth more segments than its largest sets need, so that even those can skip a few expensive segments.
        """
        shingles, offsets = self._hashed_sets(docs["text"])
        sizes = np.diff(offsets)
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        band_limits = self._band_tops(int(sizes.max(initial=1)))
        own_band = np.searchsorted(band_limits, sizes)
        lowest_band = np.searchsorted(band_limits, -(-sizes * numerator // denominator))
        own_band_rows = np.flatnonzero(sizes)
        lower_band_rows = np.flatnonzero(lowest_band < own_band)
        rows = np.append(own_band_rows, lower_band_rows)
        band_limit = band_limits[
            np.append(own_band[own_band_rows], lowest_band[lower_band_rows])
        ]
        size = sizes[rows]
        # Similar sets are matched in the band of the smaller set, whose size bounds their symmetric difference.
        max_diff, band_max_diff = (
            smaller_size * (denominator - numerator) // numerator
            for smaller_size in (np.minimum(size, band_limit), band_limit)
        )
        num_segments = band_max_diff + 1 + (band_max_diff + 7) // 8

        elements = shingles[concat_ranges(offsets[rows], size)]
        # Scaling preserves hash order, so the elements of a segment stay contiguous.
        segment_ids = (elements >> (_HASH_BITS - 31)).astype(np.int64) * np.repeat(
            num_segments, size
        ) >> 31
        set_indices = row_indices(num_segments)
        hashes = mix64(elements).view(np.int64)
        subset_offsets = sizes_to_offsets(
            np.bincount(
                np.repeat(sizes_to_offsets(num_segments)[:-1], size) + segment_ids,
                minlength=len(set_indices),
            )
        )
        subsets = {
            "key": row_sums(hashes, subset_offsets)
            + mix64(
                ~(band_limit[set_indices] << 32 | concat_ranges(0, num_segments))
            ).view(np.int64),
            "doc_id": docs["doc_id"].to_numpy()[rows][set_indices],
            "spare": (steps * num_segments - max_diff - 1)[set_indices],
        }
        return subsets, hashes, subset_offsets

    def _band_tops(self, max_size: int) -> np.ndarray:
        """Return each band's maximum set size. Bands are wide enough that similar sets are at most one band apart."""
        band_limits = [1]
        while band_limits[-1] < max_size:
            band_limits.append(
                int((band_limits[-1] + 1) * max(1 / self.threshold**2, Fraction(9, 8)))
            )
        return np.array(band_limits)

    def _windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, Iterator[np.ndarray]]:
        """Return each shingle's row index and its word indices by position. Short texts are padded to one shingle."""
        lengths = np.diff(words.offsets)
        padding = np.where(lengths > 0, np.maximum(self.width - lengths, 0), 0)
        padded = np.insert(
            words.indices, np.repeat(words.offsets[1:], padding), len(words.distinct)
        )
        counts = np.maximum(lengths + padding - self.width + 1, 0)
        starts = concat_ranges(sizes_to_offsets(lengths + padding)[:-1], counts)
        return row_indices(counts), (
            padded[position:][starts] for position in range(self.width)
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(pc.ascii_lower(texts))
        rows, words_by_position = self._windows(words)
        word_hashes = np.append(hash_words(words.distinct), np.uint64(1))
        shingles = np.zeros(len(rows), np.uint64)
        for word_indices in words_by_position:
            shingles = mix64(shingles + word_hashes[word_indices])
        distinct = _distinct(
            rows.astype(np.uint64) << _HASH_BITS | shingles >> (64 - _HASH_BITS)
        )
        sizes = np.bincount(
            (distinct >> _HASH_BITS).astype(np.int64), minlength=len(texts)
        )
        return distinct & ((1 << _HASH_BITS) - 1), sizes_to_offsets(sizes)

    def _numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's row index and a collision-free integer id shared by identical shingles."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        rows, words_by_position = self._windows(words)
        shingles = np.zeros(len(rows), np.int64)
        for word_indices in words_by_position:
            shingles = _append_digits(shingles, word_indices, len(words.distinct) + 1)
        return rows, shingles

    def _exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, shingles = self._numbered_shingles(texts)
        distinct = _distinct(rows << 32 | _dictionary_encode(shingles))
        return distinct & 0xFFFFFFFF, sizes_to_offsets(
            np.bincount(distinct >> 32, minlength=len(texts))
        )


def deletion_entries(lists: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return each deletion's ``key``, with its parent subset's key (``larger``) and posting list length.

    Each subset is also emitted under its own key with length 0, so that a matching deletion shows up as a duplicate.
    """
    keys = lists["key"].to_numpy()
    lengths = lists["length"].to_numpy()
    deletions, offsets = to_bytes_and_offsets(lists["deletions"])
    rows = row_indices(np.diff(offsets) // keys.itemsize)
    zeros = np.zeros_like(keys)
    return {
        "key": np.append(deletions.view(np.int64), keys),
        "larger": np.append(keys[rows], zeros),
        "larger_length": np.append(lengths[rows], zeros),
    }


class _InvertedIndex:
    """Per-tile posting lists. Each row is indexed under its ``posts`` keys and looks up its ``probes`` keys."""

    def __init__(self, docs: pa.Table, tiles: np.ndarray) -> None:
        (posting_keys, posting_rows), (probe_keys, probe_rows) = (
            self._entries(docs[name], tiles) for name in ("posts", "probes")
        )
        order = np.argsort(posting_keys)
        self._rows = posting_rows[order]
        self._starts = np.searchsorted(posting_keys[order], probe_keys)
        self._sizes = (
            np.searchsorted(posting_keys[order], probe_keys, "right") - self._starts
        )
        self._probes = sizes_to_offsets(np.bincount(probe_rows, minlength=len(tiles)))

    def met_by(self, row: int, tile_start: int, tile_end: int) -> np.ndarray:
        """Return the rows in the posting lists that ``row`` probes. Its tile spans rows ``[tile_start, tile_end)``."""
        probes = slice(self._probes[row], self._probes[row + 1])
        is_candidate = np.zeros(tile_end - tile_start, bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[probes], self._sizes[probes])]
            - tile_start
        ] = True
        return tile_start + np.flatnonzero(is_candidate)

    @staticmethod
    def _entries(
        lists: pa.ChunkedArray, tiles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = row_indices(pc.list_value_length(lists).to_numpy())
        return pc.list_flatten(lists).to_numpy() ^ tiles[rows], rows


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[is_run_start(values)]


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _append_digits(numbers: np.ndarray, digits: np.ndarray, base: int) -> np.ndarray:
    """Append a digit to each number, dictionary-encoding the numbers first if the result would overflow."""
    if (int(numbers.max(initial=0)) + 1) * base >= 1 << 63:
        numbers = _dictionary_encode(numbers)
    return numbers * base + digits
