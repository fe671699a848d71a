"""Request/response kernels for distributed n-gram counting: blocks request counts for scoring, buckets aggregate them.

A request holds a block's distinct keys for one bucket, sorted ascending and delta-encoded. The response uses the same
order, so it omits the keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from barriometer.llm.kernels.arrays import (
    as_binary,
    as_lists,
    group_by_bucket,
    to_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    row_indices,
    pack_varints,
    text_chunks,
    unpack_varints,
)
from barriometer.llm.kernels.words import hash_words, split_lowercase_words

CORPORA = ["target", "background"]

_END_KEY = 0
_UNKNOWN_ID, _PADDING_ID, _FIRST_ID = 0, 1, 2


def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its distinct word hashes in ``words`` and indices into them in ``tokens``.

    Words are sorted by descending frequency, so that most tokens encode to one or two bytes.
    """
    for chunk_index, chunk in enumerate(text_chunks(batches)):
        words = split_lowercase_words(chunk["text"], r"[^\pL\pN\pM]+")
        tokens, lengths = (
            np.insert(words.indices, words.offsets[1:], len(words.distinct)),
            np.diff(words.offsets) + 1,
        )
        by_frequency = np.argsort(-np.bincount(tokens))
        keys = np.append(hash_words(words.distinct).view(np.int64), _END_KEY)[
            by_frequency
        ]
        documents = chunk.drop_columns("text").append_column(
            "length", pa.array(lengths)
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | chunk_index],
                **{
                    f"{corpus}_tokens": [lengths @ np.asarray(chunk[corpus])]
                    for corpus in CORPORA
                },
                "documents": as_lists(documents.to_struct_array(), [0, len(chunk)]),
                "words": as_binary(keys, [0, len(keys)]),
                "tokens": pack_varints(
                    np.argsort(by_frequency)[tokens], [0, len(tokens)]
                ),
            }
        )


def build_word_requests(
    blocks: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the unigram count requests for each block."""
    for block in (
        _Block(batch[row : row + 1]) for batch in blocks for row in range(len(batch))
    ):
        counts = [
            np.bincount(block.tokens[mask], minlength=len(block.words))
            for mask in block.is_counted
        ]
        yield from _build_requests(
            block, 1, block.words, counts, num_buckets
        ).to_batches()


def build_vocabulary(questions: pa.Table, num_buckets: int, min_count: int) -> pa.Table:
    """Return responses with each word's counts and globally unique id. Only the first row holds the bucket's totals."""
    keys, key_indices, offsets, totals = _aggregate_requests(questions)
    in_vocab = (totals[0] >= min_count) | (keys == _END_KEY)
    ids = np.where(
        in_vocab,
        _FIRST_ID
        + (np.cumsum(in_vocab) - 1) * num_buckets
        + questions["bucket"][0].as_py(),
        _UNKNOWN_ID,
    )
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            **_build_responses(questions, key_indices, offsets, totals),
            "ids": pack_varints(ids[key_indices], offsets),
            **{
                f"{corpus}_unknown": is_first_row * total[~in_vocab].sum()
                for corpus, total in zip(CORPORA, totals)
            },
            "n_words": is_first_row * in_vocab.sum(),
            "last_id": is_first_row * ids.max(),
        }
    )


def count_ngrams(questions: pa.Table) -> pa.Table:
    """Return responses with the total counts of each requested n-gram."""
    return pa.table(_build_responses(questions, *_aggregate_requests(questions)[1:]))


class _Block:
    """A deserialised block, with ``words`` sorted ascending. ``is_counted`` holds one token mask per corpus."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        documents = row["documents"][0].values
        self.number = row["block"][0].as_py()
        self.doc_ids = documents.field("doc_id")
        self.lengths = documents.field("length").to_numpy()
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.is_counted = np.repeat(
            [np.asarray(documents.field(corpus)) for corpus in CORPORA],
            self.lengths,
            axis=1,
        )
        self.words, word_indices = np.unique(
            to_bytes_and_offsets(row["words"])[0].view(np.int64), return_inverse=True
        )
        self.tokens = word_indices[unpack_varints(row["tokens"])[0]]


@dataclass(frozen=True)
class ModelParameters:
    """Parameters of both language models, shared by all blocks. Tuples are ordered (target, background)."""

    order: int
    smoothing: float
    buckets: int
    vocabulary_size: int
    last_id: int
    tokens: tuple[int, int]
    unknown_tokens: tuple[int, int]

    def ask_about_ngrams(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        """Build a block's count requests for n-grams of order 2 and higher."""
        block, requests = _Block(row), []
        (ids,) = self._answers(responses, 1, block.words, block.tokens, ["ids"])
        for n, ngrams in enumerate(self._ngram_keys(ids, block.starts), 2):
            keys, key_indices = np.unique(ngrams, return_inverse=True)
            counts = [
                np.bincount(key_indices[mask], minlength=len(keys))
                for mask in block.is_counted
            ]
            requests.append(_build_requests(block, n, keys, counts, self.buckets))
        return pa.concat_tables(requests)

    def score(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute both models' cross-entropy losses, and their difference, for a block's background documents."""
        block = _Block(row)
        ids, *counts = self._answers(
            responses, 1, block.words, block.tokens, ["ids", *CORPORA]
        )
        starts, lengths = block.starts, block.lengths
        doc_indices = row_indices(lengths)
        scale = np.array([[1], [self.tokens[0] / self.tokens[1]]])

        def leave_one_out(
            total_counts: np.ndarray, doc_counts: np.ndarray
        ) -> np.ndarray:
            return (total_counts - block.is_counted * doc_counts) * scale

        counts = np.where(
            ids == _UNKNOWN_ID, np.array(self.unknown_tokens)[:, None], counts
        )
        counts = leave_one_out(counts, _count_within_document(ids, doc_indices))
        # Every document has one start and one end, so the end token's count is also the context count of a first word.
        end_token_counts = counts[:, starts + lengths - 1]
        probability = counts + 1
        probability /= (
            leave_one_out(np.array(self.tokens)[:, None], lengths[doc_indices])
            + self.vocabulary_size
        )
        for n, keys in enumerate(self._ngram_keys(ids, starts), 2):
            context_counts = np.roll(counts, 1, axis=1)
            context_counts[:, starts] = end_token_counts
            counts = self._answers(
                responses, n, *np.unique(keys, return_inverse=True), CORPORA
            )
            counts = leave_one_out(counts, _count_within_document(keys, doc_indices))
            probability = (counts + self.smoothing * probability) / (
                context_counts + self.smoothing
            )
        target_loss, background_loss = (
            -np.add.reduceat(np.log2(probability), starts, axis=1) / lengths
        )
        columns = [
            block.doc_ids,
            lengths,
            target_loss,
            background_loss,
            target_loss - background_loss,
        ]
        scores = pa.table(
            columns, ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
        )
        return scores.filter(block.is_counted[1, starts])

    def _ngram_keys(self, ids: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """For each order from 2, yield the key of the n-gram ending at each token: its ids as digits, modulo 2^64."""
        base = (self.last_id + 1) | 1
        keys = ids
        lagged_ids = ids
        for _ in range(1, self.order):
            lagged_ids = np.roll(lagged_ids, 1)
            lagged_ids[starts] = _PADDING_ID
            keys = keys * base + lagged_ids
            yield keys

    def _answers(
        self,
        responses: pa.Table,
        n: int,
        keys: np.ndarray,
        indices: np.ndarray,
        columns: list[str],
    ) -> np.ndarray:
        """Look up the response values for ``keys[indices]`` in each of ``columns``."""
        responses = responses.filter(pc.equal(responses["n"], n)).sort_by("bucket")
        request_positions = np.empty(len(keys), np.int64)
        request_positions[_hash_partition(keys, self.buckets)[0]] = np.arange(len(keys))
        indices = request_positions[indices]
        return np.array(
            [unpack_varints(responses[column])[0][indices] for column in columns]
        )


def _count_within_document(keys: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's key within its own document."""
    group_ids = (
        pa.array(mix64(keys).view(np.int64) + doc_indices)
        .dictionary_encode()
        .indices.to_numpy()
    )
    return np.bincount(group_ids)[group_ids]


def _hash_partition(
    keys: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return group_by_bucket(mix64(keys) % np.uint64(num_buckets), num_buckets)


def _build_requests(
    block: _Block, n: int, keys: np.ndarray, counts: list[np.ndarray], num_buckets: int
) -> pa.Table:
    order, bucket_ids, offsets = _hash_partition(keys, num_buckets)
    keys = keys[order]
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    routing_columns = {
        "n": np.full(len(bucket_ids), n),
        "bucket": bucket_ids,
        "block": np.full(len(bucket_ids), block.number),
    }
    count_columns = {
        corpus: pack_varints(count[order], offsets)
        for corpus, count in zip(CORPORA, counts)
    }
    return pa.table(
        {**routing_columns, **count_columns, "keys": pack_varints(deltas, offsets)}
    )


def _aggregate_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, each requested key's index into them, the request offsets and per-corpus totals."""
    deltas, offsets = unpack_varints(questions["keys"])
    prefix_sums = sizes_to_offsets(deltas)
    keys, key_indices = np.unique(
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        return_inverse=True,
    )
    return (
        keys,
        key_indices,
        offsets,
        [
            np.bincount(key_indices, unpack_varints(questions[corpus])[0]).astype(
                np.int64
            )
            for corpus in CORPORA
        ],
    )


def _build_responses(
    questions: pa.Table,
    key_indices: np.ndarray,
    offsets: np.ndarray,
    totals: list[np.ndarray],
) -> dict:
    routing_columns = {name: questions[name] for name in ("n", "bucket", "block")}
    return routing_columns | {
        corpus: pack_varints(total[key_indices], offsets)
        for corpus, total in zip(CORPORA, totals)
    }
