"""Packing of examples into training sequences under three capacity constraints.

Each example consumes tokens, segments and loss tokens (tokens that contribute to the loss).
Sequences are filled greedily with the example whose demand vector has the largest dot product with
the remaining capacity. Based on Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin
packing" (2011).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.tasks import Converter, Rows, map_rows, to_utf8
from tillwise.llm.tokens import (
    TOKEN_ID_DTYPE,
    slice_token_ids,
    pack_ids,
    build_text_encoder,
)

# Number of chunks buffered for packing. A larger pool gives more candidates but slows each placement.
POOL_SIZE = 1024


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. If ``loss_tokens`` is None, it defaults to ``tokens``."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int | None = None

    def __post_init__(self):
        if self.as_vector().min() < 1:
            raise ValueError("all limits must be positive")

    def as_vector(self) -> np.ndarray:
        """Return the limits as a (tokens, segments, loss tokens) vector."""
        loss_tokens = self.tokens if self.loss_tokens is None else self.loss_tokens
        return np.array([self.tokens, self.segments, loss_tokens])


class _Piece(NamedTuple):
    key: object
    start: int
    example_tokens: int
    ids: bytes
    mask: bytes

    @property
    def needs(self) -> tuple[int, int, int]:
        return len(self.mask), 1, self.mask.count(1)

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : end * TOKEN_ID_DTYPE.itemsize]
        return self._replace(
            start=self.start + start, ids=ids, mask=self.mask[start:end]
        )

    def reach(self, start: int, capacity: np.ndarray) -> int:
        """Return the end offset of the longest slice from ``start`` that fits in ``capacity``."""
        max_tokens, _, max_loss_tokens = capacity.tolist()
        window = self.mask[start : start + max_tokens]
        if window.count(1) <= max_loss_tokens:
            return start + len(window)
        return start + int(
            np.flatnonzero(np.frombuffer(window, np.uint8))[max_loss_tokens]
        )


def _split_into_chunks(examples: Rows, capacity: np.ndarray) -> Iterator[_Piece]:
    for key, ids, mask in examples:
        length = len(ids) // TOKEN_ID_DTYPE.itemsize
        normalized_mask = (
            mask[:length].translate(b"\0" + b"\1" * 255).ljust(length, b"\1")
        )
        example = _Piece(key, 0, length, ids, normalized_mask)
        start = 0
        while start < length:
            yield example.part(start, start := example.reach(start, capacity))


def _pack_chunks(
    chunks: Iterator[_Piece], capacity: np.ndarray, max_gap: int
) -> Iterator[list[_Piece]]:
    pool: list[_Piece] = []
    demands = np.zeros((3, POOL_SIZE))
    weights = 1 / capacity**2

    def add_chunk(chunk: _Piece) -> None:
        demands[:, len(pool)] = chunk.needs
        pool.append(chunk)

    def pop_chunk(idx: int) -> _Piece:
        pool[idx], pool[-1] = pool[-1], pool[idx]
        demands[:, idx] = demands[:, len(pool) - 1]
        return pool.pop()

    def select_next_chunk(remaining: np.ndarray) -> _Piece | None:
        for chunk in islice(chunks, POOL_SIZE - len(pool)):
            add_chunk(chunk)
        if not (pool and remaining[0] and remaining[1]):
            return None
        pool_demands = demands[:, : len(pool)]
        scores = (remaining * weights) @ pool_demands
        feasible_scores = scores * (pool_demands <= remaining[:, None]).all(axis=0)
        if feasible_scores[best_idx := feasible_scores.argmax()]:
            return pop_chunk(best_idx)
        if remaining[0] <= max_gap or not (
            end := pool[best_idx := scores.argmax()].reach(0, remaining)
        ):
            return None
        chunk = pop_chunk(best_idx)
        add_chunk(chunk.part(end, len(chunk.mask)))
        return chunk.part(0, end)

    while True:
        sequence, remaining = [], capacity.copy()
        while chunk := select_next_chunk(remaining):
            sequence.append(chunk)
            remaining -= chunk.needs
        if not sequence:
            return
        yield sequence


def _build_sequences(
    limits: SequenceLimits, max_gap: int | None, pad_id: int, examples: Rows
) -> Rows:
    capacity = limits.as_vector()
    max_gap = limits.tokens if max_gap is None else max_gap
    for sequence in _pack_chunks(
        _split_into_chunks(examples, capacity), capacity, max_gap
    ):
        segments, length = [], 0
        for chunk in sequence:
            segments.append(
                (chunk.key, chunk.start, len(chunk.mask), chunk.example_tokens, length)
            )
            length += len(chunk.mask)
        pad_length = 0 if length.bit_count() == 1 else limits.tokens - length
        ids = (
            b"".join(chunk.ids for chunk in sequence) + pack_ids([pad_id]) * pad_length
        )
        mask = b"".join(chunk.mask for chunk in sequence) + bytes(pad_length)
        yield length, mask.count(1), ids, mask, segments


def _pack_rows(
    df: DataFrame, pack_fn: Callable[[Rows], Rows], **converters: Converter
) -> DataFrame:
    segment_schema = (
        f"key {df.schema['key'].dataType.simpleString()}, start long, length long, "
        "example_tokens long, offset long"
    )
    # Sort within partitions so that task retries produce the same sequences.
    sequences = map_rows(
        df.sortWithinPartitions(*df.columns),
        pack_fn,
        "n_tokens long, n_loss_tokens long, ids binary, loss_mask binary, "
        f"segments array<struct<{segment_schema}>>",
        **converters,
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def pack_sequences(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int | None = None,
    pad_id: int = 0,
    key_col: str = "doc_id",
    ids_col: str = "ids",
    loss_mask: str | None = None,
) -> DataFrame:
    """Pack tokenized examples into training sequences, returning one row per sequence.

    The output columns are sequence_id, n_tokens, n_loss_tokens, ids, loss_mask and segments.

    ``loss_mask`` names a binary column with one byte per token, where 0 excludes the token from the
    loss (e.g. in a prompt). Tokens with no mask byte contribute to the loss. An example is split
    only if it exceeds a limit on its own, or to fill a gap of more than ``max_gap`` tokens where
    nothing fits whole. Sequences are padded to the token limit unless their length is a power of two.

    Examples with null or empty ids are skipped. Rows with null or duplicate keys are packed
    normally, and other columns are ignored. Each partition is packed independently, without a
    shuffle; repartition first to mix sources. Sequence ids are unique but not consecutive.
    """
    df = examples.select(
        key_col, to_utf8(ids_col), to_utf8(loss_mask) if loss_mask else F.lit(b"")
    )
    return _pack_rows(
        df.toDF("key", "ids", "mask"),
        partial(_build_sequences, limits, max_gap, pad_id),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int = 1,
    limits: SequenceLimits = SequenceLimits(),
    max_gap: int | None = 8,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack (doc_id, text) rows in the same task. See ``pack_sequences``.

    ``eos_id`` is appended to each document. A null text is treated as empty, so it takes one token.
    All tokens contribute to the loss.
    """
    df = docs.select("doc_id", to_utf8("text"), F.lit(b"")).toDF("key", "text", "mask")
    encode = build_text_encoder(docs.sparkSession, tokenizer, eos_id)
    return _pack_rows(
        df, partial(_build_sequences, limits, max_gap, pad_id), text=encode
    )


def pack_instructions(
    pairs: DataFrame,
    tokenizer: str,
    limits: SequenceLimits,
    eos_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize and pack (doc_id, prompt, response) rows. See ``pack_sequences``.

    A pair that fits within the limits is never split. Only the response and its trailing ``eos_id``
    contribute to the loss. Null texts are treated as empty.
    """

    def pack_partition(rows: Rows) -> Rows:
        examples = (
            (key, prompt + response, bytes(len(prompt) // TOKEN_ID_DTYPE.itemsize))
            for key, prompt, response in rows
        )
        return _build_sequences(limits, None, pad_id, examples)

    spark = pairs.sparkSession
    df = pairs.select("doc_id", to_utf8("prompt"), to_utf8("response")).toDF(
        "key", "ask", "reply"
    )
    encode_prompt = build_text_encoder(spark, tokenizer)
    encode_response = build_text_encoder(spark, tokenizer, eos_id)
    return _pack_rows(df, pack_partition, ask=encode_prompt, reply=encode_response)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment with its source document, position in the sequence and token ids."""
    segments = sequences.select("sequence_id", "ids", F.inline("segments"))
    return segments.withColumn(
        "ids", slice_token_ids("ids", F.col("offset"), F.col("length"))
    ).select(
        F.col("key").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )
