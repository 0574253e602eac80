"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file.

A short word is stored as an array of token ids and an array of merge ranks, one for each adjacent
pair. Each step finds the lowest rank, merges that pair and updates the neighbouring ranks. Steps
are vectorized: all words with the same number of tokens are processed as the rows of one matrix.
"""

import heapq
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwise.llm.arrays import (
    decode_utf8,
    split_binary,
    lengths_to_offsets,
    code_points,
    join_strings,
)
from tillwise.llm.splitting import BYTE_ALPHABET, WordEncoder, is_byte_level_bpe
from tillwise.llm.tasks import cache_on_workers, to_utf8, with_batch_results
from tillwise.llm.tokens import TOKEN_ID_DTYPE

SHORT_WORD_LENGTH = 96

_CHAR_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_ALPHABET)}


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Delete one entry from each row, at the index given in ``columns``."""
    is_before = np.arange(matrix.shape[1] - 1) < columns[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


class Merges:
    """Ranked BPE merge rules for a vocabulary, applied to sequences of token ids."""

    def __init__(self, vocabulary: dict[str, int], pairs: list[list[str]]):
        ranks = {
            vocabulary[a] << 32 | vocabulary[b]: rank
            for rank, (a, b) in enumerate(pairs)
        }
        self._never, self._rank_of = len(pairs), ranks
        self._pairs = pd.Index(np.fromiter(ranks, np.int64))
        self._ranks = np.array([*ranks.values(), self._never], np.int32)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)

    def _between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return self._ranks[pair_indices].reshape(left.shape)

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Merge each word's pair at ``positions`` and update the ranks next to the new token."""
        rows = np.arange(len(tokens))
        merged = self._merged[ranks[rows, positions]]
        tokens = _delete_per_row(tokens, positions)
        ranks = _delete_per_row(ranks, positions)
        tokens[rows, positions] = merged
        for adjacent in (positions - 1, positions):
            row = np.flatnonzero((adjacent >= 0) & (adjacent < ranks.shape[1]))
            col = adjacent[row]
            ranks[row, col] = self._between(tokens[row, col], tokens[row, col + 1])
        return tokens, ranks

    def merge_short(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge words of up to ``SHORT_WORD_LENGTH`` tokens in place, updating ``lengths``."""
        max_width = int(lengths.max(where=lengths <= SHORT_WORD_LENGTH, initial=1))
        by_width = {
            width: np.flatnonzero(lengths == width) for width in range(max_width, 1, -1)
        }
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width, new_words in by_width.items():
            new_tokens = ids[starts[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._between(new_tokens[:, :-1], new_tokens[:, 1:])]
            )
            positions = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(positions)), positions] != self._never
            done = words[~can_merge]
            ids[starts[done, None] + np.arange(width)], lengths[done] = (
                tokens[~can_merge],
                width,
            )
            words = words[can_merge]
            tokens, ranks = self._merge_at(
                tokens[can_merge], ranks[can_merge], positions[can_merge]
            )
        ids[starts[words]], lengths[words] = tokens[:, 0], 1

    def merge_long(self, word: list[int]) -> list[int]:
        """Apply merges using a heap, for words so long that repeated scans would stall a task."""
        tokens = dict(enumerate(word))
        next_pos = {pos: pos + 1 for pos in tokens}
        prev_pos = {pos: pos - 1 for pos in tokens}

        def get_rank(pos: int) -> int:
            if pos not in tokens or next_pos[pos] not in tokens:
                return self._never
            return self._rank_of.get(
                tokens[pos] << 32 | tokens[next_pos[pos]], self._never
            )

        heap = sorted((get_rank(pos), pos) for pos in tokens)
        while heap and heap[0][0] != self._never:
            queued_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == queued_rank:
                del tokens[next_pos[pos]]
                tokens[pos], next_pos[pos] = (
                    int(self._merged[queued_rank]),
                    next_pos[next_pos[pos]],
                )
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return list(tokens.values())


class Codec:
    """Batch encoder and decoder built from the JSON contents of a tokenizer file."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        self._suffix = config["model"]["end_of_word_suffix"] or ""
        pairs = [
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        ]
        self._merges = Merges(vocabulary, pairs)
        self._byte_ids = np.zeros((2, ord(max(BYTE_ALPHABET)) + 1), np.int32)
        for is_last, suffix in enumerate(("", self._suffix)):
            byte_ids = [vocabulary[char + suffix] for char in BYTE_ALPHABET]
            self._byte_ids[is_last, code_points(BYTE_ALPHABET)] = byte_ids
        self.encode = WordEncoder(config, self._encode_words).encode

        self._has_decoder = bool(config["decoder"])
        self._added = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        tokens = {
            token_id: token for token, token_id in vocabulary.items()
        } | self._added
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chars = code_points(join_strings(words, ""))
        char_counts = pc.utf8_length(words).to_numpy()
        offsets = lengths_to_offsets(char_counts)
        lengths = char_counts.copy()
        ids = self._byte_ids[0, chars]
        ids[offsets[1:] - 1] = self._byte_ids[1, chars[offsets[1:] - 1]]
        self._merges.merge_short(ids, offsets[:-1], lengths)
        for word_idx in np.flatnonzero(char_counts > SHORT_WORD_LENGTH):
            merged = self._merges.merge_long(
                ids[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            ids[offsets[word_idx] :][: len(merged)], lengths[word_idx] = merged, len(
                merged
            )
        is_token = np.arange(len(ids)) < (offsets[:-1] + lengths).repeat(char_counts)
        return split_binary(
            ids[is_token].astype(TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        def to_bytes(token_id: int, token: str) -> bytes:
            if token_id in self._added:
                return token.encode() + b" " * bool(self._suffix)
            word = token.removesuffix(self._suffix)
            return bytes(map(_CHAR_TO_BYTE.__getitem__, word)) + b" " * (word != token)

        return pa.array(
            [t and to_bytes(i, t) for i, t in enumerate(self._tokens.to_pylist())]
        )

    def decode(self, packed: pa.Array, readable: bool = False) -> pa.Array:
        """Decode each value of a packed ``ids`` column to text."""
        ids = np.frombuffer(b"".join(packed.to_pylist()), TOKEN_ID_DTYPE)
        offsets = lengths_to_offsets(
            pc.binary_length(packed).to_numpy() // TOKEN_ID_DTYPE.itemsize
        )
        as_bytes = readable or self._has_decoder
        lookup = self._token_bytes if as_bytes else self._tokens
        tokens = lookup.take(np.minimum(ids, len(lookup) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        tokens_by_text = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not as_bytes:
            return pc.binary_join(tokens_by_text, " ")
        texts = decode_utf8(pc.binary_join(tokens_by_text, pa.scalar(b"")))
        return pc.utf8_rtrim(texts, " ") if self._suffix else texts


def _read_definition(tokenizer: str) -> str:
    definition = Path(tokenizer).read_text("utf-8")
    config = json.loads(definition)
    decoder = config["decoder"] and config["decoder"]["type"]
    if not is_byte_level_bpe(config) or decoder not in (None, "ByteLevel"):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    return definition


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of the full text, using the tokenizer file at path ``tokenizer``.

    The output matches the tokenizers library without special tokens, truncation or padding. Added
    tokens that appear in the text get their own ids, and rank ties merge leftmost first. Null or
    empty text produces no ids. All rows are preserved, including duplicates, and an existing
    ``ids`` column is replaced.
    """
    codec = cache_on_workers(docs.sparkSession, Codec, _read_definition(tokenizer))
    return with_batch_results(
        docs, lambda texts: [codec().encode(texts)], [to_utf8(text)], "ids binary"
    )


def decode(
    docs: DataFrame, tokenizer: str, ids: str = "ids", readable: bool = False
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from the token ids, keeping special tokens.

    If the file defines no decoder, tokens are joined with spaces, as in the tokenizers library; set
    ``readable`` to get plain words instead. Unknown ids are skipped, and null ids give empty text.
    """
    codec = cache_on_workers(docs.sparkSession, Codec, _read_definition(tokenizer))
    return with_batch_results(
        docs,
        lambda packed: [codec().decode(packed, readable)],
        [to_utf8(ids)],
        "decoded string",
    )


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Run ``encode`` and ``decode`` in one step to show what a tokenizer preserves of each text."""
    codec = cache_on_workers(docs.sparkSession, Codec, _read_definition(tokenizer))

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec().encode(texts)
        return [ids, codec().decode(ids)]

    return with_batch_results(
        docs, encode_and_decode, [to_utf8(text)], "ids binary, decoded string"
    )
