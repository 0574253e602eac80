"""Store a tokenized corpus as compressed binary files with random access to any span.

A folder contains ``.tokens`` files, whose names sort in document order, and the table
``manifest.parquet``, which is written last and records each file's token offset in the corpus.
File layout (little-endian):

    patched frame-of-reference blocks of all token ids (see ``pfor``)
    block index: offset i64 of each block, followed by the end offset of the last block
    document index: key i64, null-key flag u8, and token count i64, for each document
    footer: block count i64 | document count i64 | magic
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import storage
from tillwise.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from tillwise.llm.tasks import Rows, map_rows, to_utf8
from tillwise.llm.tokens import TOKEN_ID_DTYPE, build_text_encoder
from tillwise.operators.ordering import accumulate_rows
from tillwise.session import get_shuffle_partitions
from tillwise.sources import files
from tillwise.sources.tables import read_table, replace_table
from tillwise.sources.workspace import materialize

MAGIC = b"TOKPFOR1"

_FOOTER = struct.Struct("<qq8s")
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("key", "<i8"), ("unnamed", "?"), ("length", "<i8")])
_TOKEN_BATCH_SIZE = 1024 * BLOCK_SIZE


def _write_file(
    stream: pa.NativeFile, documents: Rows, percentile: float
) -> tuple[int, int]:
    entries, sizes, buffer = bytearray(), [[0]], bytearray()
    batch_bytes = _TOKEN_BATCH_SIZE * TOKEN_ID_DTYPE.itemsize

    def flush() -> None:
        data, block_sizes = encode_blocks(
            np.frombuffer(buffer[:batch_bytes], TOKEN_ID_DTYPE), percentile
        )
        stream.write(data)
        sizes.append(block_sizes)
        del buffer[:batch_bytes]

    for key, ids in documents:
        entries += struct.pack(
            "<q?q", key or 0, key is None, len(ids) // TOKEN_ID_DTYPE.itemsize
        )
        buffer += ids
        while len(buffer) >= batch_bytes:
            flush()
    if buffer:
        flush()
    offsets = np.concatenate(sizes).cumsum(dtype=_OFFSET_DTYPE)
    index = np.frombuffer(entries, _DOCUMENT_DTYPE)
    stream.write(
        offsets.tobytes() + entries + _FOOTER.pack(len(offsets) - 1, len(index), MAGIC)
    )
    return len(index), int(index["length"].sum())


class TokenFile:
    """Random-access reader for a single ``.tokens`` file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, self._documents, _ = _FOOTER.unpack(footer)
        self._file = file
        self._documents_at = footer_offset - self._documents * _DOCUMENT_DTYPE.itemsize
        self._starts_at = self._documents_at - (n_blocks + 1) * _OFFSET_DTYPE.itemsize
        self._capacity = n_blocks * BLOCK_SIZE

    def _array(self, dtype: np.dtype, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)

    def span(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        if not 0 <= start <= end <= self._capacity:
            raise IndexError(f"the file has no ids {start} to {end}")
        if start == end:
            return np.empty(0, TOKEN_ID_DTYPE)
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        offsets = self._array(
            _OFFSET_DTYPE,
            self._starts_at + start_block * _OFFSET_DTYPE.itemsize,
            end_block - start_block + 1,
        )
        data = self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's key, token offset within the file, and token ids."""
        index = self._array(_DOCUMENT_DTYPE, self._documents_at, self._documents)
        start, buffer = 0, np.empty(0, TOKEN_ID_DTYPE)
        for key, is_null_key, length in map(np.void.item, index):
            if length > len(buffer):
                buffer = self.span(
                    start, min(start + max(length, _TOKEN_BATCH_SIZE), self._capacity)
                )
            yield None if is_null_key else key, start, buffer[:length]
            start, buffer = start + length, buffer[length:]


def _write_files(
    folder: str, percentile: float, file_tokens: int, documents: Rows
) -> Rows:
    file_groups = storage.split_into_files(
        documents, lambda row: len(row[1]) // TOKEN_ID_DTYPE.itemsize, file_tokens
    )
    for name, rows in file_groups:
        with storage.create_file(f"{folder}/{name}.tokens") as stream:
            counts = _write_file(stream, rows, percentile)
            size = stream.tell()
        yield f"{name}.tokens", *counts, size


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    percentile: float = 90,
    file_tokens: int = 1 << 26,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write tokenized texts to a new folder in ascending integer key order and return the manifest.

    The manifest columns are file, n_documents, n_tokens, n_bytes and start. ``percentile`` percent
    of a block's ids fit its bit width, and the rest are patched as exceptions. Null text is treated
    as empty. Null keys sort first, rows with the same key are adjacent in a deterministic order,
    and duplicate rows are preserved. Other columns are ignored.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    storage.require_empty_folder(spark, folder)
    texts_df = docs.select(
        F.col(key).cast("long").alias("key"), to_utf8(text).alias("text")
    )
    # Sort before tokenizing, since range partitioning takes an extra pass to find its boundaries.
    sort_keys = ["key", F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    file_stats_df = map_rows(
        sorted_df,
        partial(
            _write_files, files.qualify_path(spark, folder), percentile, file_tokens
        ),
        "file string, n_documents long, n_tokens long, n_bytes long",
        text=build_text_encoder(spark, tokenizer, end_id),
    )
    cumulative_df = accumulate_rows(
        materialize(file_stats_df), ["file"], "n_tokens"
    ).rows
    start = (F.col("running_total") - F.col("n_tokens")).alias("start")
    return replace_table(
        cumulative_df.select(*file_stats_df.columns, start), folder, "manifest"
    )


def _read_files(folder: str, manifest: Rows) -> Rows:
    for name, file_start in manifest:
        with storage.open_file(f"{folder}/{name}") as file:
            for key, start, ids in TokenFile(file).documents():
                yield key, file_start + start, ids.tobytes()


def read_token_files(
    spark: SparkSession, folder: str, key: str = "doc_id"
) -> DataFrame:
    """Read each document's key, ``start`` offset in the corpus, and ``ids`` from token files."""
    manifest = read_table(spark, folder, "manifest").select("file", "start")
    read_partition = partial(_read_files, files.qualify_path(spark, folder))
    partitioned_df = manifest.repartitionByRange(get_shuffle_partitions(spark), "file")
    return map_rows(
        partitioned_df, read_partition, f"`{key}` long, start long, ids binary"
    )
