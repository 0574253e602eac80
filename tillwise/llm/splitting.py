"""Fast pre-tokenization for byte-level BPE tokenizers.

The tokenizers library spends most of its time tracking offsets through every step. This module
splits a batch into chunks at word boundaries, then normalizes and pre-tokenizes only distinct
chunks. Common characters take a fast path. Chunks with any others fall back to the library's
normalizer and pre-tokenizer, so Unicode version differences never affect the results.
"""

import codecs
import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tillwise.llm.arrays import (
    MemoizedFunction,
    decode_utf8,
    lengths_to_offsets,
    join_strings,
    map_and_join,
)

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - _PRINTABLE_BYTES)
BYTE_ALPHABET = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(0x100)
)

# Matches anything but Latin, Cyrillic, kana, common ideographs and punctuation. Those are in NFC
# in any context, and their Unicode categories and lowercase mappings have long been stable.
_UNCOMMON_CHAR_PATTERN = "[^!-~\u00a1-\u024f\u0400-\u0481\u2010-\u2027\u3041-\u3094\u30a1-\u30fe\u4e00-\u9fa5]"

# Normalizer and pre-tokenizer config for tokenizers that lowercase text and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
# Pre-tokenizer config for tokenizers that leave the text unchanged.
_BYTE_LEVEL_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]

_WORD_OR_LINE_END = regex.compile(f"{_WORD_PATTERN}|\n")
_BEFORE_SPACE = re.compile(r"(?<=[!-~])(?= )")


def _get_stage_steps(rules: dict, stage: str) -> list[dict]:
    stage_config = rules[stage] or {"normalizers": []}
    steps = stage_config.get(
        "normalizers", stage_config.get("pretokenizers", [stage_config])
    )
    return [{k: v for k, v in step.items() if k != "trim_offsets"} for step in steps]


def is_byte_level_bpe(rules: dict) -> bool:
    """Return whether a tokenizer config is in one of the two families ``WordEncoder`` supports."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    match_flags = ("single_word", "lstrip", "rstrip", "normalized")
    model = rules["model"]
    steps = (
        _get_stage_steps(rules, "normalizer"),
        _get_stage_steps(rules, "pre_tokenizer"),
    )
    suffixes = ("", model.get("end_of_word_suffix") or "")
    return (
        model["type"] == "BPE"
        and steps
        in (
            (_LOWERCASE_NORMALIZERS, _WORD_PRE_TOKENIZERS),
            ([], _BYTE_LEVEL_PRE_TOKENIZERS),
        )
        and all(
            byte + suffix in model["vocab"]
            for byte in BYTE_ALPHABET
            for suffix in suffixes
        )
        and not any(model.get(name) for name in unsupported_options)
        and not any(
            token[name] for token in rules["added_tokens"] for name in match_flags
        )
        and not any(
            re.search(r"\s", token["content"]) for token in rules["added_tokens"]
        )
    )


class WordEncoder:
    """Encodes batches of texts, given a function that maps distinct words to packed token ids."""

    def __init__(self, rules: dict, encode_words: Callable[[pa.Array], pa.Array]):
        added_vocab = {token["content"]: token["id"] for token in rules["added_tokens"]}
        self._added = {
            token: token_id.to_bytes(4, "little")
            for token, token_id in added_vocab.items()
        }
        longest_first = sorted(added_vocab, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        stub_model = rules["model"] | {"vocab": added_vocab, "merges": []}
        self._library = Tokenizer.from_str(json.dumps(rules | {"model": stub_model}))
        self._drops_spaces = (
            _get_stage_steps(rules, "pre_tokenizer") == _WORD_PRE_TOKENIZERS
        )
        self._encode_words = encode_words
        self._chunk_ids = MemoizedFunction(self._encode_chunks)

    def _encode_common(self, chunks: pa.Array) -> pa.Array:
        joined_words = " ".join(
            _WORD_OR_LINE_END.findall(join_strings(chunks, "\n").lower() + "\n")
        )
        byte_level_text, _ = codecs.charmap_decode(
            joined_words.encode(), "strict", BYTE_ALPHABET
        )
        words = pc.split_pattern(
            pa.array([byte_level_text]), BYTE_ALPHABET[ord(" ")]
        ).values
        is_word = pc.not_equal(words, BYTE_ALPHABET[ord("\n")])
        line_ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))[
            : len(chunks)
        ]
        offsets = lengths_to_offsets(np.diff(line_ends, prepend=-1) - 1)
        words_by_chunk = pa.ListArray.from_arrays(offsets, words.filter(is_word))
        return map_and_join(words_by_chunk, self._encode_words)

    def _split(self, text: str) -> list[str]:
        if self._drops_spaces:
            text = self._library.normalizer.normalize_str(text)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        texts = parts.to_pylist()
        words = [[] if text in self._added else self._split(text) for text in texts]
        encoded = map_and_join(
            pa.array(words, pa.list_(pa.string())), self._encode_words
        )
        return pc.coalesce(pa.array(map(self._added.get, texts), pa.binary()), encoded)

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        parts = [self._at_added.split(chunk) for chunk in chunks.to_pylist()]
        return map_and_join(pa.array(parts, pa.list_(pa.string())), self._encode_parts)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        if not self._drops_spaces:
            return self._encode_any(chunks)
        needs_fallback = pc.match_substring_regex(chunks, _UNCOMMON_CHAR_PATTERN)
        for token in self._added:
            needs_fallback = pc.or_(needs_fallback, pc.match_substring(chunks, token))
        fast_path_ids = self._encode_common(pc.if_else(needs_fallback, "", chunks))
        return pc.replace_with_mask(
            fast_path_ids,
            needs_fallback,
            self._encode_any(chunks.filter(needs_fallback)),
        )

    def encode(self, values: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 encoded text."""
        texts = decode_utf8(values)
        if self._drops_spaces:
            return map_and_join(pc.ascii_split_whitespace(texts), self._chunk_ids)
        chunks = [_BEFORE_SPACE.split(text) for text in texts.to_pylist()]
        return map_and_join(pa.array(chunks, pa.list_(pa.string())), self._chunk_ids)
