"""Tests for WARC reading and writing. All forged and corrupt records are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import rows
from tillwise.llm import queries
from tillwise.llm.warc import read_warc, resolve_revisits, write_warc
from tillwise.sources.tables import read_table, replace_table, create_small_df

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(payload, compress=False):
    """Build a WARC record as another tool might. Gzip level 0 leaves payload bytes verbatim."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
    record = header % len(payload) + payload + b"\r\n\r\n"
    return gzip.compress(record, 0) if compress else record


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 61), (True, 61), (False, None)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compress, split_bytes):
    embedded = make_warc_record(b"forged", compress)
    # The last forged record ends exactly where its enclosing record does, so a real one follows it.
    forged_payloads = [
        embedded * 12,
        b"x" + make_warc_record(embedded * 3, compress),
        b"WARC/1.0\r\n",
        embedded[:-4],
    ]
    payloads = [b"", *forged_payloads, b"\x1f\x8b\x08" * 50, b"last"]
    records = [make_warc_record(payload, compress) for payload in payloads]
    for name in ("a crawl", "100%"):
        (tmp_path / f"{name}.warc{'.gz' * compress}").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").write_bytes(b"")
    result_df = read_warc(spark, str(tmp_path), split_bytes)
    offsets = accumulate(map(len, records), initial=0)
    expected = [
        (offset, payload, "two lines") for offset, payload in zip(offsets, payloads)
    ]
    assert rows(result_df, "offset", "payload", result_df.headers["note"]) == sorted(
        expected * 2
    )


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record(b"a" * 300)[:-9],
        make_warc_record(b"a") * 2 + b"junk" + make_warc_record(b"b") * 2,
        b"\n" + make_warc_record(b"a"),
    ],
    ids=["truncated", "junk between", "junk first"],
)
def test_corrupt_file_raises(spark, tmp_path, damaged):
    (tmp_path / "damaged.warc").write_bytes(damaged)
    with pytest.raises(Exception, match="damaged.warc: no valid WARC record"):
        read_warc(spark, str(tmp_path), split_bytes=100).collect()


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    texts = [*EDGE_CASE_TEXTS, make_warc_record(b"forged").decode()]
    records = [
        (key, f"https://example.org/{key}", text) for key, text in enumerate(texts)
    ]
    pages = with_conflicting_columns(
        create_small_df(spark, records, PAGE_SCHEMA), "payload", "identity", "original"
    )
    manifest = write_warc(
        pages.coalesce(2), str(tmp_path), compress=compress, file_bytes=900
    )
    assert manifest.count() > 2 and sum(n for _, n in rows(manifest)) == len(texts)
    result_df = resolve_revisits(read_warc(spark, str(tmp_path)), ["payload"])
    assert rows(result_df, "target_uri", "payload") == sorted(
        (url, (html or "").encode()) for _, url, html in records
    )


def test_response_and_revisit_record_format(spark, tmp_path):
    records = [
        (2, "http://a/ b\r\nX: y", "same"),
        (1, None, "same"),
        (None, "u", "same"),
    ]
    small_and_duplicate_records = [(3, "u", "ab"), (4, "u", "ab"), (1, None, "same")]
    pages = create_small_df(spark, records + small_and_duplicate_records, PAGE_SCHEMA)
    write_warc(pages, str(tmp_path), 3, captured_at=datetime(2024, 10, 1, tzinfo=UTC))
    actual = rows(read_warc(spark, str(tmp_path)), "record_type", "payload", "headers")
    assert [row[:2] for row in actual] == [
        *[("response", b"ab")] * 2,
        *[("response", b"same")] * 2,
        *[("revisit", b"")] * 2,
    ]
    page_headers = {
        dict(headers).get("page-id"): dict(headers) for _, _, headers in actual
    }
    assert page_headers["2"]["warc-refers-to"] == page_headers["1"]["warc-record-id"]
    assert page_headers[None]["warc-refers-to"] == page_headers["1"]["warc-record-id"]
    assert (
        page_headers["2"]["warc-payload-digest"]
        == page_headers["1"]["warc-payload-digest"]
    )
    assert page_headers["2"]["warc-target-uri"] == "http://a/%20b%0D%0AX:%20y"
    assert page_headers["1"]["warc-date"] == "2024-10-01T00:00:00Z"
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 6


def test_empty_input(spark, tmp_path):
    replace_table(create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path), "pages")
    assert rows(queries.warc_round_trip(spark, str(tmp_path))) == []


def test_round_trip_query_returns_metadata_for_every_page(
    scattered, small_shop, tmp_path
):
    records = rows(read_table(scattered, small_shop, "pages"))
    records += [
        (1000 + n, None, html)
        for n, html in enumerate([None, "", *[records[3][2]] * 30])
    ]
    replace_table(
        create_small_df(scattered, records[::-1], PAGE_SCHEMA), str(tmp_path), "pages"
    )
    first_ids, expected = {}, []
    for key, _, html in records:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = (
            ("revisit", first_ids[payload])
            if payload in first_ids
            else ("response", None)
        )
        expected.append((key, len(payload), digest, *kind))
        first_ids.setdefault(payload, key)
    assert rows(queries.warc_round_trip(scattered, str(tmp_path))) == expected
