"""Read and write token ids as compressed binary files that can be decoded in parallel.

A dataset is a versioned table whose current folder contains:

- ``frequencies.bin``: the frequency table shared by all blocks, with a 32-bit count per token id.
- ``tokens-START.rans``: consecutive blocks, named after the position of their first token, so that file names sort
  in ``doc_id`` order. Each block contains whole documents and is encoded independently.
- ``checkpoints/``: a Parquet table with the file, byte range, start position and document range of each block.

Block layout (little-endian): the header described below; a 64-bit id per document; a 64-bit rANS state per lane; a
32-bit length per document; the 32-bit encoded words; one byte per document, set to 1 if its id is null; a CRC-32 of
all preceding bytes.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from barriometer.kernels.files import locate, published
from barriometer.llm.bpe import read_tokenizer
from barriometer.llm.kernels.arrays import (
    as_binary,
    as_lists,
    sizes_to_offsets,
    text_chunks,
)
from barriometer.llm.kernels.pieces import PieceEncoder, is_plain_byte_level
from barriometer.llm.kernels.rans import RansCoder, quantise
from barriometer.llm.tables import estimate_num_partitions, materialize, select_texts
from barriometer.llm.workers import BroadcastModel
from barriometer.runtime import parallelism
from barriometer.sources.versions import new_version, resolve_table_path

# Magic, frequency table CRC-32, start position, counts of tokens, words, documents and lanes, decoded ids CRC-32.
_HEADER_FORMAT = "<4sIQQQIII4x"
_MAGIC = b"RNS1"
_TEXT_BYTES_PER_TASK = 32 << 20
_BLOCKS_PER_TASK = 8
_BLOCK_SCHEMA = (
    "part int, position bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<int>, "
    "ids binary, symbols array<bigint>, counts array<bigint>"
)
_CHECKPOINT_SCHEMA = "file string, offset bigint, size bigint, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"


def write_token_files(
    docs: DataFrame, dataset: str, tokenizer: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each full text, append ``end_id``, and overwrite ``dataset`` with the token ids in ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null document ids sort first, duplicate ids are ordered by text hash,
    and duplicate rows are preserved. Other columns are ignored. Empty input produces a dataset with no blocks.
    """
    spark = docs.sparkSession
    if end_id < 0:
        raise ValueError("The end id must not be negative.")
    encoder = BroadcastModel(spark, _build_library_encoder, read_tokenizer(tokenizer))
    sort_keys = ["doc_id", "digest", "split"]
    texts = select_texts(docs).selectExpr(
        "*", "xxhash64(text) AS digest", "spark_partition_id() AS split"
    )
    sorted_texts = texts.repartitionByRange(
        estimate_num_partitions(docs, _TEXT_BYTES_PER_TASK), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = materialize(
        sorted_texts.mapInArrow(
            lambda batches: _tokenize_blocks(batches, encoder.get, end_id),
            _BLOCK_SCHEMA,
        )
    )
    frequencies = _compute_frequencies(blocks)
    # One row per sorted partition.
    partition_totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    partition_offsets = partition_totals.selectExpr(
        "part", "sum(total) OVER (ORDER BY part) - total AS earlier"
    )
    positioned_blocks = blocks.join(F.broadcast(partition_offsets), "part").selectExpr(
        "earlier + position AS start", "n_tokens", "doc_ids", "lengths", "ids"
    )
    schema = to_arrow_schema(StructType.fromDDL(_CHECKPOINT_SCHEMA))
    with new_version(spark, dataset) as folder:
        with published(*locate(f"{folder}/frequencies.bin")) as stream:
            stream.write(frequencies.tobytes())

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                list(_write_blocks(batches, folder, frequencies)), schema
            )

        materialize(
            positioned_blocks.mapInArrow(write_partition, _CHECKPOINT_SCHEMA),
            f"{folder}/checkpoints",
        )


def read_token_files(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` position, ``n_tokens``, and ``ids`` (32-bit little-endian).

    Tasks use the checkpoints table to seek to their blocks. A checksum mismatch fails the job.
    """
    folder = resolve_table_path(spark, dataset)
    filesystem, root = locate(folder)
    with filesystem.open_input_stream(f"{root}/frequencies.bin") as stream:
        frequencies = np.frombuffer(stream.read(), "<u4")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RansCoder(frequencies)
        table_crc = zlib.crc32(frequencies)
        filesystem, root = locate(folder)
        for checkpoint in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{checkpoint['file']}") as file:
                yield _decode_block(
                    file.read_at(checkpoint["size"], checkpoint["offset"]),
                    coder,
                    table_crc,
                )

    checkpoints = spark.read.schema(_CHECKPOINT_SCHEMA).parquet(f"{folder}/checkpoints")
    num_partitions = max(parallelism(spark), checkpoints.count() // _BLOCKS_PER_TASK)
    sorted_checkpoints = checkpoints.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return sorted_checkpoints.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_library_encoder(source: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not is_plain_byte_level(json.loads(source)):
        return lambda texts: pa.array(
            [encode(text.as_py()) for text in texts], pa.list_(pa.int32())
        )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return PieceEncoder(
        encode, lambda word: [token.id for token in tokenize(word)], added_tokens
    ).encode


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], get_encoder: Callable, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with its documents, their token ids in the narrowest dtype, and the count of each id."""
    partition_id = TaskContext.get().partitionId()
    position = 0
    for chunk in text_chunks(batches):
        encoded = get_encoder()(chunk["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "position": [position],
                "n_tokens": [len(ids)],
                "doc_ids": as_lists(chunk["doc_id"], [0, len(chunk)]),
                "lengths": as_lists(np.diff(offsets) + 1, [0, len(chunk)]),
                "ids": as_binary(
                    ids.astype(np.min_scalar_type(symbols[-1])), [0, len(ids)]
                ),
                "symbols": as_lists(symbols, [0, len(symbols)]),
                "counts": as_lists(counts[symbols], [0, len(symbols)]),
            }
        )
        position += len(ids)


def _compute_frequencies(blocks: DataFrame) -> np.ndarray:
    """Compute the corpus-wide frequency table. At most one row per vocabulary id is collected to the driver."""
    token_counts = (
        blocks.selectExpr("inline(arrays_zip(symbols, counts))")
        .groupBy("symbols")
        .sum("counts")
        .toArrow()
    )
    symbols, counts = (column.to_numpy() for column in token_counts.columns)
    return quantise(np.bincount(symbols, counts, minlength=1))


def _write_blocks(
    batches: Iterator[pa.RecordBatch], folder: str, frequencies: np.ndarray
) -> Iterator[dict]:
    """Write each run of consecutive blocks to one file. Retries are idempotent: a task rewrites the same files."""
    coder = RansCoder(frequencies)
    table_crc = zlib.crc32(frequencies)
    expected_start = None
    with ExitStack() as stack:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            start, n_tokens, doc_ids = (
                block["start"].as_py(),
                block["n_tokens"].as_py(),
                block["doc_ids"].values,
            )
            if start != expected_start:
                stack.close()
                filename, offset = f"tokens-{start:020d}.rans", 0
                stream = stack.enter_context(published(*locate(f"{folder}/{filename}")))
            size = stream.write(_encode_block(block, coder, table_crc))
            doc_range = {
                "first_doc_id": doc_ids[0].as_py(),
                "last_doc_id": doc_ids[-1].as_py(),
            }
            yield {
                "file": filename,
                "offset": offset,
                "size": size,
                "start": start,
                "n_tokens": n_tokens,
                **doc_range,
            }
            offset, expected_start = offset + size, start + n_tokens


def _encode_block(block: pa.StructScalar, coder: RansCoder, table_crc: int) -> bytes:
    ids_buffer = block["ids"].as_buffer()
    doc_ids = block["doc_ids"].values
    ids = np.frombuffer(ids_buffer, f"u{len(ids_buffer) // block['n_tokens'].as_py()}")
    states, words = coder.encode(ids)
    sizes = len(ids), len(words), len(doc_ids), len(states)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        table_crc,
        block["start"].as_py(),
        *sizes,
        zlib.crc32(ids.astype("<u4")),
    )
    filled_doc_ids = np.asarray(doc_ids.fill_null(0), "<i8")
    lengths = np.asarray(block["lengths"].values, "<u4")
    content = b"".join(
        [header, filled_doc_ids, states, lengths, words, np.asarray(doc_ids.is_null())]
    )
    return content + zlib.crc32(content).to_bytes(4, "little")


def _decode_block(content: bytes, coder: RansCoder, table_crc: int) -> pa.RecordBatch:
    if (
        not content.startswith(_MAGIC)
        or zlib.crc32(content[:-4]).to_bytes(4, "little") != content[-4:]
    ):
        raise ValueError("A block of tokens fails its checksum.")
    _, stored_table_crc, start, n_tokens, n_words, n_docs, n_lanes, ids_crc = (
        struct.unpack_from(_HEADER_FORMAT, content)
    )
    if stored_table_crc != table_crc:
        raise ValueError("The frequency table fails the checksum of a block.")
    sections = []
    offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in (
        ("<i8", n_docs),
        ("<i8", n_lanes),
        ("<u4", n_docs),
        ("<u4", n_words),
        ("?", n_docs),
    ):
        sections.append(np.frombuffer(content, dtype, count, offset))
        offset += sections[-1].nbytes
    doc_ids, states, lengths, words, is_null = sections
    ids = coder.decode(states, words, n_tokens)
    offsets = sizes_to_offsets(lengths)
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("The decoded tokens of a block fail their checksum.")
    arrays = [
        pa.array(doc_ids, mask=is_null),
        start + offsets[:-1],
        np.diff(offsets),
        as_binary(ids, offsets),
    ]
    return pa.record_batch(arrays, ["doc_id", "start", "n_tokens", "ids"])
