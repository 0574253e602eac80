import hashlib
import json
import re
import sys
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    thorough_settings,
    prose,
    unpacked,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm import bpe, queries, splitting
from tillwise.llm.arrays import MemoizedFunction
from tillwise.llm.tokens import pack_ids, tokenize, tokenizer_path
from tillwise.sources.tables import create_small_df

WORDS, BYTES = FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@cache
def both(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return bpe.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    encoded = codec.encode(pa.array(texts, pa.binary()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(unpacked, encoded.to_pylist())) == expected
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


@pytest.mark.parametrize("name", FILES)
@thorough_settings
@given(st.lists(st.text() | st.text("aAsStT'éİ1² \n\u0301\u00a0.<|>"), max_size=4))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_fast_path_characters_split_like_reference_tokenizer():
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    common_chars = re.sub(splitting._UNCOMMON_CHAR_PATTERN, "", all_chars)
    assert_matches_reference_tokenizer(
        WORDS, [" ".join(f"a{c}.{c}{c}1" for c in common_chars)]
    )


@pytest.mark.parametrize("name", FILES)
def test_short_word_length_boundary(name):
    lengths = [
        1,
        2,
        bpe.SHORT_WORD_LENGTH - 1,
        bpe.SHORT_WORD_LENGTH,
        bpe.SHORT_WORD_LENGTH + 1,
        5000,
    ]
    long_word = prose(1, 2000).replace(" ", "")
    assert_matches_reference_tokenizer(
        name, [word[:n] for n in lengths for word in (long_word, "a" * n)]
    )


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("encoder", [bpe.encode, tokenize])
def test_handles_edge_case_texts_and_conflicting_columns(spark, name, encoder):
    reference = both(name)[1]
    path = tokenizer_path(name)
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "ids", "decoded"
    ).coalesce(1)
    result_df = bpe.decode(encoder(docs, path), path)
    assert result_df.columns == docs.columns
    for doc_id, ids, decoded in rows(result_df, "doc_id", "ids", "decoded"):
        assert (
            unpacked(ids)
            == reference.encode(
                EDGE_CASE_TEXTS[doc_id] or "", add_special_tokens=False
            ).ids
        )
        assert decoded == reference.decode(unpacked(ids), skip_special_tokens=False)


def test_readable_decoding_skips_unknown_ids_and_handles_null(spark, library):
    ids = library.encode("Déjà vu,  WORLD", add_special_tokens=False).ids
    ids_df = create_small_df(
        spark, [(pack_ids([2**32 - 1, *ids]),), (None,)], "ids binary"
    )
    decoded_df = bpe.decode(ids_df, tokenizer_path(), readable=True)
    assert rows(decoded_df, "decoded") == [("",), ("déjà vu , world",)]


def test_invalid_utf8_bytes_become_replacement_characters():
    codec, _ = both(BYTES)
    assert codec.decode(codec.encode(pa.array([b"a\xffb"]))).to_pylist() == ["a\ufffdb"]


def test_handles_empty_input(spark):
    path = tokenizer_path()
    assert rows(bpe.decode(bpe.encode(documents(spark, []), path), path)) == []


def test_unsupported_tokenizer_falls_back_to_library_without_truncation(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "words.json"))
    assert not splitting.is_byte_level_bpe(json.loads(tokenizer.to_str()))
    docs = documents(spark, ["a b a"])
    assert rows(tokenize(docs, path, end_id=9), "ids") == [(pack_ids([1, 0, 1, 9]),)]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(docs, path)


def test_memoized_results_stay_correct_when_cache_is_full():
    computed_keys = []

    def cast_to_binary(keys):
        computed_keys.extend(keys.to_pylist())
        return keys.cast(pa.binary())

    memoized = MemoizedFunction(cast_to_binary, capacity_bytes=200)
    for start in range(0, 100, 5):
        keys = ["frequent", *map(str, range(start, start + 9))]
        assert memoized(pa.array(keys)).to_pylist() == [key.encode() for key in keys]
    assert computed_keys.count("frequent") == 1


def test_query_hashes_match_reference_tokenizer(spark, small_shop, library, sample_ids):
    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    assert rows(queries.bpe_round_trip(spark, small_shop)) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)),
            sha256(library.decode(ids, False).encode()),
        )
        for doc_id, ids in sample_ids.items()
    ]
