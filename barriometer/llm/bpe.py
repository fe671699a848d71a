"""Byte-level BPE with a backtracking encoder and an offset-table decoder. Neither algorithm requires a shuffle."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barriometer.llm.kernels.arrays import (
    as_binary,
    chunk_slices,
    to_bytes_and_offsets,
    sizes_to_offsets,
    text_chunks,
)
from barriometer.llm.kernels.backtracking import BacktrackingEncoder
from barriometer.llm.kernels.pieces import (
    BYTE_SPELLINGS,
    PieceEncoder,
    is_plain_byte_level,
)
from barriometer.llm.tables import select_texts
from barriometer.llm.workers import BroadcastModel
from barriometer.runtime import repartition_small_scan

Batches = Iterator[pa.RecordBatch]

_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_MAX_TOKENIZER_BYTES = 128 << 20


def read_tokenizer(path: str | None = None) -> str:
    """The content of a tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    It is broadcast, so only the machine that submits the job needs the file.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"]) / _DEFAULT_TOKENIZER_FILE
    )
    if file.stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer file.")
    return file.read_text(encoding="utf-8")


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``token_ids``, matching the ``tokenizers`` library's output.

    No special tokens are added and there is no truncation or padding. Null or empty text yields no tokens. Rows are
    encoded independently, so null and duplicate document ids are preserved. Other columns are ignored.
    """
    return repartition_small_scan(select_texts(docs)).mapInArrow(
        _make_batch_encoder(docs.sparkSession, tokenizer), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text`` for each row, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    """
    tokens_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(token_ids AS array<int>) AS token_ids"
    )
    return tokens_df.mapInArrow(
        _make_batch_decoder(encoded.sparkSession, tokenizer),
        f"{_ENCODED_SCHEMA}, text string",
    )


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, packed: bool = False
) -> DataFrame:
    """Run the equivalent of :func:`encode` then :func:`decode`, using one Python worker per task instead of two.

    If ``packed`` is true, token ids are returned as binary (32-bit little-endian integers) instead of an array.
    """
    encoder = _make_batch_encoder(docs.sparkSession, tokenizer)
    decoder = _make_batch_decoder(docs.sparkSession, tokenizer)

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in decoder(encoder(batches)):
            ids = batch["token_ids"]
            ids = (
                as_binary(ids.values.to_numpy().astype("<u4"), ids.offsets)
                if packed
                else ids
            )
            yield batch.set_column(1, "token_ids", ids)

    schema = (
        f"doc_id bigint, token_ids {'binary' if packed else 'array<int>'}, text string"
    )
    return repartition_small_scan(select_texts(docs)).mapInArrow(
        encode_and_decode, schema
    )


def _make_batch_encoder(
    spark: SparkSession, tokenizer: str | None
) -> Callable[[Batches], Batches]:
    source = read_tokenizer(tokenizer)
    _parse_tokenizer(source)
    encoder = BroadcastModel(spark, _build_encoder, source)

    def encode_texts(batches: Batches) -> Batches:
        for chunk in text_chunks(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "token_ids": encoder.get().encode(chunk["text"]),
                }
            )

    return encode_texts


def _make_batch_decoder(
    spark: SparkSession, tokenizer: str | None
) -> Callable[[Batches], Batches]:
    offset_table = spark.sparkContext.broadcast(
        _build_offset_table(_parse_tokenizer(read_tokenizer(tokenizer)))
    )

    def decode_ids(batches: Batches) -> Batches:
        for batch in batches:
            sizes = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for rows in chunk_slices(4 * sizes):
                ids = batch["token_ids"][rows].flatten().fill_null(-1).to_numpy()
                yield batch[rows].append_column(
                    "text",
                    _ids_to_text(
                        offset_table.value, ids, sizes_to_offsets(sizes[rows])
                    ),
                )

    return decode_ids


def _parse_tokenizer(source: str) -> dict[str, Any]:
    """Parse tokenizer JSON and normalize merges to pairs. Raise ``ValueError`` unless it is plain byte-level BPE."""
    spec = json.loads(source)
    model = spec["model"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model.get("type") != "BPE"
        or model.get("ignore_merges")
        or any(options)
        or not is_plain_byte_level(spec)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
    model["merges"] = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    known_tokens = set(BYTE_SPELLINGS)
    if not known_tokens <= model["vocab"].keys():
        raise ValueError("The vocabulary must have a token for every byte.")
    for left, right in model["merges"]:
        if left not in known_tokens or right not in known_tokens:
            raise ValueError(
                f"The merge of {left!r} and {right!r} comes before its parts are made."
            )
        known_tokens.add(left + right)
    return spec


def _build_encoder(source: str) -> PieceEncoder:
    spec = _parse_tokenizer(source)
    encoder = BacktrackingEncoder(spec)
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    return PieceEncoder(encoder.encode, encoder.encode_word, added_tokens)


def _build_offset_table(spec: dict[str, Any]) -> pa.BinaryArray:
    """Pack all token bytes into one buffer with an offset per token id. Unknown ids use a trailing empty entry."""
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_SPELLINGS)}
    vocab = spec["model"]["vocab"] | {
        token["content"]: token["id"] for token in spec["added_tokens"]
    }
    entries = [b""] * (max(vocab.values()) + 2)
    for token, token_id in vocab.items():
        entries[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return pa.array(entries, pa.binary())


def _ids_to_text(
    offset_table: pa.BinaryArray, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    data, token_offsets = to_bytes_and_offsets(
        offset_table.take(np.minimum(ids.view(np.uint32), len(offset_table) - 1))
    )
    text_bytes = as_binary(data, token_offsets[offsets])
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in text_bytes.to_pylist()],
            pa.string(),
        )
