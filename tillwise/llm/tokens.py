"""Tokenization with the tokenizers library, and the token id format shared by all operators.

An ``ids`` column is binary: little-endian unsigned 32-bit integers. It moves between Python and
the JVM in a single copy, Spark can slice and hash it, and ``numpy.frombuffer`` can read it.
"""

import json
import os
from collections.abc import Sequence
from functools import partial
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.arrays import decode_utf8, split_binary, lengths_to_offsets
from tillwise.llm.splitting import WordEncoder, is_byte_level_bpe
from tillwise.llm.tasks import Converter, cache_on_workers, to_utf8, with_batch_results

TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids to the binary format of an ``ids`` column."""
    return pack(f"<{len(ids)}I", *ids)


def count_token_ids(ids: str = "ids") -> Column:
    """Return the number of token ids in each value of an ``ids`` column."""
    return (F.octet_length(ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def slice_token_ids(ids: str, start: Column, length: Column) -> Column:
    """Return ``length`` token ids from the zero-based position ``start``."""
    first_byte = start * TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = length * TOKEN_ID_DTYPE.itemsize
    return F.substring(ids, first_byte.cast("int"), n_bytes.cast("int"))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    ids, lengths = [], []
    for tokens in map(tokenizer.model.tokenize, words.to_pylist()):
        ids += [token.id for token in tokens]
        lengths.append(len(tokens))
    return split_binary(np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths))


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(t, add_special_tokens=False)
        for t in decode_utf8(texts).to_pylist()
    )
    return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())


def _build_encoder(definition: str) -> Converter:
    """Build a batch encoder. For supported BPE tokenizers, it encodes each distinct word once."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if is_byte_level_bpe(config):
        return WordEncoder(config, partial(_encode_words, tokenizer)).encode
    return partial(_encode_texts, tokenizer)


def build_text_encoder(
    spark: SparkSession, tokenizer: str, end_id: int | None = None
) -> Converter:
    """Return a function for tasks to encode batches of UTF-8 texts, as ``tokenize`` does."""
    get_encoder = cache_on_workers(
        spark, _build_encoder, Path(tokenizer).read_text("utf-8")
    )
    suffix = pack_ids([] if end_id is None else [end_id])
    return lambda texts: pc.binary_join_element_wise(get_encoder()(texts), suffix, b"")


def tokenize(
    docs: DataFrame, tokenizer: str, end_id: int | None = None, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the full text's token ids, followed by ``end_id`` if given.

    ``tokenizer`` is the path of a tokenizer file. No special tokens are added and nothing is
    truncated. Null text is treated as empty. All rows are kept, and any ``ids`` column is replaced.
    """
    encode = build_text_encoder(docs.sparkSession, tokenizer, end_id)
    return with_batch_results(
        docs, lambda texts: [encode(texts)], [to_utf8(text)], "ids binary"
    )
