"""Write pages as WARC archives and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a top-level record from one embedded in a payload.
Tasks therefore only report candidate records and their end offsets. The top-level records are those
reachable from the start of the file, which pointer jumping finds in a logarithmic number of passes.
"""

import base64
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import storage
from tillwise.llm.selection import anti_join_keys
from tillwise.llm.tasks import Rows, map_rows, to_utf8
from tillwise.llm.warc_records import Split, format_record, payload_digest
from tillwise.operators.joins import splittable_join
from tillwise.session import get_shuffle_partitions
from tillwise.sources import files
from tillwise.sources.workspace import materialize

PAGE_HEADER = "page-id"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7F]")
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to string, "
    "target_uri string, headers map<string, string>, http_head binary, payload binary, "
    "payload_digest string"
)


def _format_record_id(record_hash: bytes) -> str:
    return f"<{uuid.UUID(bytes=record_hash[:16], version=5).urn}>"


def _escape_target_uri(url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _format_page_record(row: tuple, date: str, compress: bool) -> bytes:
    record_hash, page_id, url, size, sha1, payload, original_hash = row
    headers = {
        "WARC-Type": "revisit" if original_hash else "response",
        "WARC-Record-ID": _format_record_id(record_hash),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "WARC-Profile": original_hash and REVISIT_PROFILE,
        "WARC-Refers-To": original_hash and _format_record_id(original_hash),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER_TEMPLATE.format(size).encode() + payload, compress
    )


def _write_files(
    folder: str, date: str, compress: bool, file_bytes: int, rows: Rows
) -> Rows:
    records = (_format_page_record(row, date, compress) for row in rows)
    for name, file_records in storage.split_into_files(records, len, file_bytes):
        path = f"{folder}/{name}.warc{'.gz' * compress}"
        count = 0
        with storage.create_file(path) as stream:
            for count, record in enumerate(file_records, 1):
                stream.write(record)
        yield path, count


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder and return the files written.

    The payload is the UTF-8 encoded html, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record,
    and the others become revisit records that refer to it and have no payload. Null ids sort last,
    and ties are broken by a hash of the url. Duplicate rows produce identical records. A null url
    is written as ``about:blank``, and spaces and control characters in urls are percent-encoded.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    storage.require_empty_folder(spark, folder)
    page_id = F.col("page_id").cast("long").alias("page")
    rows = pages.select(page_id, "url", to_utf8("html").alias("payload"))
    record_key = F.to_json(F.struct("page", "url", "content"))
    hashed = rows.withColumns(
        {
            "size": F.octet_length("payload"),
            "sha1": F.unhex(F.sha1("payload")),
            "content": F.unhex(F.sha2("payload", 256)),
        }
    ).withColumn("identity", F.unhex(F.sha1(record_key)))

    index = materialize(hashed.drop("payload")).filter(
        F.col("size") >= min_revisit_bytes
    )
    sort_key = F.struct(F.col("page").isNull().alias("unnamed"), "page", "identity")
    originals = index.groupBy("content").agg(
        F.min(sort_key)["identity"].alias("original")
    )
    matched = splittable_join(index, originals, ["content"])
    revisits = materialize(matched.filter("identity != original"))
    responses = anti_join_keys(hashed, hashed["identity"], revisits.select("identity"))

    columns = ["identity", "page", "url", "size", "sha1"]
    records = responses.select(
        *columns, "payload", F.lit(None).cast("binary").alias("original")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    written_files = materialize(
        map_rows(
            records.union(revisits.select(*columns, F.lit(b""), "original")),
            partial(
                _write_files,
                files.qualify_path(spark, folder),
                date,
                compress,
                file_bytes,
            ),
            "file string, n_records long",
        )
    )
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return written_files


def _find_candidate_records(splits: Rows) -> Rows:
    """Yield each candidate with the offset where its successor chain exits the split or breaks."""
    for path, start, end in splits:
        with storage.open_file(path) as file:
            candidates = list(
                Split(file, start, end, path.endswith(".gz")).candidates()
            )
        exit_offsets: dict[int, int] = {}
        for offset, next_offset in reversed(candidates):
            exit_offsets[offset] = exit_offsets.get(next_offset, next_offset)
            yield path, offset, exit_offsets[offset]


def _find_split_offsets(
    archives: DataFrame, pointers: DataFrame, max_splits: int
) -> DataFrame:
    """Return each (file, offset) where the record chain from offset 0 enters a split or breaks.

    After pass k, ``reachable`` holds the chain's first 2 ** k offsets and each pointer spans
    2 ** k hops.
    """
    join_keys = ["file", "offset"]
    reachable = archives.select("file", F.lit(0).cast("long").alias("offset"))
    targets = reachable.union(pointers.select("file", "target"))
    pointers = pointers.join(targets.distinct(), join_keys, "semi")
    for remaining_passes in reversed(range((max_splits - 1).bit_length())):
        pointers = materialize(pointers)
        reachable = materialize(
            reachable.union(
                pointers.join(reachable, join_keys).select("file", "target")
            )
        )
        if remaining_passes:
            next_hops = pointers.toDF("file", "target", "further")
            two_hops = pointers.join(next_hops, ["file", "target"])
            pointers = two_hops.select(*join_keys, F.col("further").alias("target"))
    return reachable


def _read_records(splits: Rows) -> Rows:
    for path, start, end in splits:
        try:
            with storage.open_file(path) as file:
                for offset, record in Split(
                    file, start, end, path.endswith(".gz")
                ).records(start):
                    header_names = (
                        "warc-type",
                        "warc-record-id",
                        "warc-refers-to",
                        "warc-target-uri",
                    )
                    digest = payload_digest(record.payload)
                    yield path, offset, *map(
                        record.headers.get, header_names
                    ), *record, digest
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error


def read_warc(
    spark: SparkSession, paths: str | list[str], split_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``paths``, returning one row per record.

    The columns are file, offset, record_type, record_id, refers_to, target_uri, ``headers`` (keyed
    by lowercase name), http_head, payload, and the payload_digest computed from that payload. Files
    are read in splits of ``split_bytes``, sized by default from the cluster's parallelism. Records
    embedded in a payload are not returned. A corrupt or truncated file raises an error; an empty
    file produces no rows.
    """
    listing = spark.read.load(paths, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    archives = materialize(
        listing.filter("length > 0").selectExpr("path AS file", "length")
    )
    total_bytes, max_file_bytes = (
        size or 0 for size in archives.agg(F.sum("length"), F.max("length")).first()
    )
    bytes_per_task = total_bytes // (4 * spark.sparkContext.defaultParallelism)
    split_bytes = split_bytes or min(max(bytes_per_task, 1 << 17), 1 << 25)

    def build_splits(start_offsets: DataFrame) -> DataFrame:
        end = F.least((F.expr(f"offset div {split_bytes}") + 1) * split_bytes, "length")
        splits = start_offsets.filter("offset < length").select(
            "file", "offset", end.alias("end")
        )
        return splits.repartition(get_shuffle_partitions(spark), "file", "end")

    offsets = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    splits = build_splits(archives.withColumn("offset", F.explode(offsets)))
    pointers = materialize(
        map_rows(
            splits, _find_candidate_records, "file string, offset long, target long"
        )
    )
    split_offsets = _find_split_offsets(
        archives, pointers, max(-(-max_file_bytes // split_bytes), 1)
    )
    return map_rows(
        build_splits(split_offsets.join(archives, "file")),
        _read_records,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced record, or with null if it is missing."""
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit.eqNullSafe(True))
    lookup = non_revisits.select(F.col("record_id").alias("refers_to"), *columns)
    originals = lookup.dropna(subset="refers_to").dropDuplicates(["refers_to"])
    resolved = splittable_join(
        revisits.drop(*columns), originals, ["refers_to"], "left"
    )
    return non_revisits.unionByName(resolved)
