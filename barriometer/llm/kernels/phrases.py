"""Kernels that split bytes into phrases, compare adjacent suffix array entries and match boundary windows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barriometer.llm.kernels.arrays import (
    as_lists,
    to_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    row_indices,
    concat_ranges,
    duplicate_masks,
)

_GRAM_BYTES = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SCAN_BYTES = 1 << 16


@dataclass(frozen=True)
class PhraseParser:
    """Content-defined chunker for matching windows of ``length`` bytes, with suffixes sorted to ``depth`` phrases.

    A *cut point* is a position where the first or last 8-gram in the next ``span`` bytes has a lower hash than all the
    others. A phrase runs from one cut point to ``span`` bytes past the next. Identical byte ranges therefore contain
    identical phrases, regardless of context.
    """

    length: int
    depth: int

    @property
    def span(self) -> int:
        return (self.length - _GRAM_BYTES) // 3 + _GRAM_BYTES

    def cuts(self, texts: pa.Array) -> pa.ListArray:
        """Return the cut points of each text as byte offsets."""
        data, offsets = to_bytes_and_offsets(texts)
        chunk_starts = range(0, len(data) - self.span + 1, _SCAN_BYTES)
        chunk_cuts = [
            start + self._cuts_within(data[start : start + _SCAN_BYTES + self.span - 1])
            for start in chunk_starts
        ]
        cuts = np.concatenate([np.empty(0, np.int64), *chunk_cuts])
        rows = np.searchsorted(offsets, cuts, "right") - 1
        in_bounds = cuts + self.span <= offsets[rows + 1]
        cut_counts = np.bincount(rows[in_bounds], minlength=len(texts))
        return as_lists(
            (cuts - offsets[rows])[in_bounds].astype(np.int32),
            sizes_to_offsets(cut_counts),
        )

    def phrases(self, docs: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Return each phrase's hash ``key``, position, and how far a window can extend without covering a neighbour."""
        data, offsets = to_bytes_and_offsets(docs["text"])
        cuts = docs["cuts"].flatten().to_numpy().astype(np.int64)
        cut_counts = pc.list_value_length(docs["cuts"]).to_numpy()
        counts = np.maximum(cut_counts - 1, 0)
        rows = row_indices(counts)
        pos = concat_ranges(0, counts)
        cut_indices = concat_ranges(sizes_to_offsets(cut_counts)[:-1], counts)
        start = cuts[cut_indices]
        end = cuts[cut_indices + 1] + self.span
        return {
            "key": _digests(data, offsets[rows] + start, offsets[rows] + end),
            "row": docs["row"].to_numpy()[rows],
            "pos": pos,
            "start": start,
            "size": end - start,
            "before": np.where(pos == 0, start, start - np.roll(start, 1) - 1),
            "after": np.where(
                pos == counts[rows] - 1, np.diff(offsets)[rows], np.roll(end, -1) - 1
            )
            - end,
        }

    def compare_adjacent(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find the byte offset at which each sorted suffix's longest common prefix (LCP) with its neighbours ends.

        ``echo`` is that offset for the previous suffix, and ``reach`` is the maximum over both neighbours. Also emit
        each candidate duplicate ``core``: a run of the suffix's leading phrases, with the start offsets ``first`` to
        ``last`` of the windows containing exactly those phrases. At batch boundaries and beyond the sort depth, every
        core is a candidate.
        """
        for batch in batches:
            start, size, before = (
                batch[name].to_numpy() for name in ("start", "size", "before")
            )
            phrase_ids = batch["names"].flatten().to_numpy()
            limits = batch["limits"].flatten().to_numpy()
            counts = pc.list_value_length(batch["names"]).to_numpy()
            row_starts, rows, positions = (
                sizes_to_offsets(counts)[:-1],
                row_indices(counts),
                concat_ranges(0, counts),
            )
            ends = np.where(
                positions == 0, (start + size)[rows], np.roll(limits, 1) + 1
            )
            previous_lcp = np.append(
                0, _common_prefix_lengths(phrase_ids, row_starts, counts)
            )
            max_lcp = np.maximum(previous_lcp, np.roll(previous_lcp, -1))
            lcp_bound = np.where(max_lcp >= self.depth, counts, max_lcp)
            lcp_bound[[0, -1]] = counts[[0, -1]]

            prefix_sums = np.cumulative_sum(
                mix64(phrase_ids + mix64(positions).view(np.int64)).view(np.int64),
                include_initial=True,
            )
            first = np.maximum((start - before)[rows], ends - self.length)
            last = np.minimum(start[rows], limits - self.length)
            is_candidate = (positions < lcp_bound[rows]) & (first <= last)
            fields = {
                "core": prefix_sums[1:] - prefix_sums[row_starts][rows],
                "first": first,
                "last": last,
                "core_end": ends,
            }
            cores = pa.StructArray.from_arrays(
                [values[is_candidate] for values in fields.values()], list(fields)
            )
            previous_lcp_end, max_lcp_end = (
                np.where(n > 0, ends[row_starts + n - 1], start)
                for n in (previous_lcp, max_lcp)
            )
            core_lists = as_lists(
                cores,
                sizes_to_offsets(np.bincount(rows[is_candidate], minlength=len(batch))),
            )
            values = [
                batch["row"],
                batch["pos"],
                start,
                previous_lcp_end,
                max_lcp_end,
                core_lists,
            ]
            yield pa.record_batch(
                values, ["row", "pos", "start", "echo", "reach", "cores"]
            )

    def match_windows(self, probes: pa.Table) -> pa.Table:
        """Find duplicate windows among probes, each defined by its ``core`` and the surrounding ``flanks``.

        Duplicates within this call are returned as spans. Where matches may fall in another call (``is_split``), each
        distinct window is also returned with its fingerprint, ``high`` and ``low``.
        """
        data, offsets = to_bytes_and_offsets(probes["flanks"])
        row, first, last = (
            probes[name].to_numpy() for name in ("row", "first", "last")
        )
        counts = last - first + 1
        probe_indices = row_indices(counts)
        shifts = concat_ranges(0, counts)
        starts = offsets[probe_indices] + shifts
        ends = (offsets[1:] - counts + 1)[probe_indices] + shifts
        # Windows match if they have the same core at the same offset and the same surrounding bytes.
        core_offsets = (
            probes["lead"].fill_null(0).to_numpy()[probe_indices] - shifts
        ) * np.asarray(probes["lead"].is_valid())[probe_indices]
        fingerprints = (
            _rolling_hashes(data, starts, ends)
            ^ mix64(probes["core"].to_numpy()[probe_indices] + core_offsets)
        ).view(np.int64)
        is_representative, is_duplicate = duplicate_masks(fingerprints)
        continues_run = is_duplicate & np.roll(is_duplicate, 1) & (shifts > 0)
        run_starts = np.flatnonzero(is_duplicate & ~continues_run)
        run_ends = np.flatnonzero(is_duplicate & ~np.roll(continues_run, -1))
        split_windows = np.flatnonzero(
            is_representative & probes["is_split"].to_numpy()[probe_indices]
        )
        low_hashes = np.append(
            np.zeros(len(run_starts), np.int64),
            _digests(data, starts[split_windows], ends[split_windows]).view(np.int64),
        )
        is_span = np.arange(len(low_hashes)) < len(run_starts)
        run_starts = np.append(run_starts, split_windows)
        run_ends = np.append(run_ends, split_windows)
        positions = first[probe_indices] + shifts
        values = [
            row[probe_indices[run_starts]],
            positions[run_starts],
            positions[run_ends] + self.length,
        ]
        values += [
            pa.array(fingerprints[run_starts], mask=is_span),
            pa.array(low_hashes, mask=is_span),
        ]
        return pa.table(values, ["row", "start", "end", "high", "low"])

    def _cuts_within(self, data: np.ndarray) -> np.ndarray:
        grams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=(1,))
        hashes = (grams * np.uint64(_HASH_MULTIPLIER) >> 32).astype(np.uint32)
        width = self.span - _GRAM_BYTES
        rolling_min, window_size = hashes, 1
        while window_size < width:
            step = min(window_size, width - window_size)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (hashes[:-width] < rolling_min[1:]) | (hashes[width:] < rolling_min[:-1])
        )


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    digests = (
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(digests, np.uint64, len(starts))


def _common_prefix_lengths(
    values: np.ndarray, row_starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the length of the longest common prefix of each row and the next."""
    max_lengths = np.minimum(counts[:-1], counts[1:])
    lcp = np.zeros(len(max_lengths), np.int64)
    pairs = np.arange(len(max_lengths))
    while len(pairs := pairs[lcp[pairs] < max_lengths[pairs]]):
        pairs = pairs[
            values[row_starts[pairs] + lcp[pairs]]
            == values[row_starts[pairs + 1] + lcp[pairs]]
        ]
        lcp[pairs] += 1
    return lcp


def _rolling_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each byte range, modulo 2^64."""
    terms = np.cumprod(np.full(len(data), _HASH_MULTIPLIER, np.uint64))
    terms *= mix64(np.arange(1, 257))[data]
    prefix_sums = np.cumulative_sum(terms, include_initial=True)
    return (prefix_sums[ends] - prefix_sums[starts]) * np.cumprod(
        np.full(len(prefix_sums), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )[starts]
