import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    thorough_settings,
    prose,
    with_conflicting_columns,
)
from tests.support import rows
from tillwise.llm import pfor, queries, storage
from tillwise.llm.token_files import TokenFile, read_token_files, write_token_files
from tillwise.llm.tokens import pack_ids, tokenizer_path
from tillwise.sources.tables import create_small_df


@thorough_settings
@given(st.integers(0, 2**32), st.integers(1, 700), st.sampled_from([1, 50, 90, 100]))
def test_pfor_round_trips_any_bit_width(seed, count, percentile):
    rng = np.random.default_rng(seed)
    widths = rng.choice(rng.integers(0, 33, 3), count, p=[0.9, 0.07, 0.03])
    values = (rng.integers(0, 2**32) + rng.integers(0, 2**widths)).astype("<u4")
    data, sizes = pfor.encode_blocks(values, percentile)
    assert len(data) == sizes.sum()
    assert (
        pfor.decode_blocks(data, sizes.cumsum() - sizes)[:count].tolist()
        == values.tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64, "<u4")
    values[5] = 1000 + 0x1235
    data, _ = pfor.encode_blocks(values, 90)
    header = pack_ids([1000]) + bytes([1, 1, 2])
    plane = b"\xaa" * 16
    exception = b"\x05\x1a\x09"
    assert data == header + plane + exception
    assert len(pfor.encode_blocks(values, 100)[0]) == 7 + 13 * 16
    assert len(pfor.encode_blocks(np.full(128, 2**32 - 1, "<u4"), 90)[0]) == 7


def test_edge_case_texts_round_trip_in_order_across_files(scattered, library, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(40))]
    docs = with_conflicting_columns(
        documents(scattered, texts), "ids", "start"
    ).repartition(3)
    folder = str(tmp_path / "my tokens")
    manifest = rows(write_token_files(docs, folder, tokenizer_path(), file_tokens=700))
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    starts = accumulate(map(len, expected), initial=0)
    actual = rows(read_token_files(scattered, folder))
    assert actual == list(zip(range(len(texts)), starts, map(pack_ids, expected)))

    corpus = [token for ids in expected for token in ids]
    assert len(manifest) > 8 and sum(row[3] for row in manifest) < 2.2 * len(corpus)
    name, _, length, _, start = max(manifest, key=lambda row: row[2])
    with storage.open_file(f"{folder}/{name}") as file:
        for first, end in [(0, 0), (127, 129), (128, 256), (length - 3, length)]:
            assert (
                TokenFile(file).span(first, end).tolist()
                == corpus[start + first : start + end]
            )


def test_sorts_null_keys_first_and_preserves_duplicates(spark, tmp_path):
    records = [(5, "a b"), (5, "a b"), (None, "a"), (-1, None)]
    docs = create_small_df(spark, records, "doc_id long, text string")
    write_token_files(docs, str(tmp_path), tokenizer_path(), end_id=2)
    result_df = read_token_files(spark, str(tmp_path))
    assert rows(result_df, "doc_id", "start") == [(None, 0), (-1, 2), (5, 3), (5, 6)]


def test_empty_input(spark, tmp_path):
    assert (
        rows(write_token_files(documents(spark, []), str(tmp_path), tokenizer_path()))
        == []
    )
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_rejects_existing_output_and_truncated_file(spark, tmp_path):
    (tmp_path / "cut.tokens").write_bytes(bytes(100))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path), tokenizer_path())
    with pytest.raises(ValueError, match="complete"):
        TokenFile(storage.open_file(str(tmp_path / "cut.tokens")))


def test_create_file_is_atomic(tmp_path):
    path = tmp_path / "part"
    with pytest.raises(InterruptedError), storage.create_file(str(path)) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()
    with storage.create_file(f"file:{path}") as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_round_trip_query_matches_reference_tokenizer(spark, small_shop, sample_ids):
    ids_with_eos = {key: [*ids, 2] for key, ids in sample_ids.items()}
    starts = accumulate(map(len, ids_with_eos.values()), initial=0)
    assert rows(queries.token_file_round_trip(spark, small_shop)) == [
        (key, start, len(ids), zlib.crc32(pack_ids(ids)))
        for (key, ids), start in zip(ids_with_eos.items(), starts)
    ]
