"""Tests for file, database and workspace I/O. All malformed files here are synthetic."""

import csv
from datetime import date
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import counting_reads, customers, sort_rows, rows, settings_changed
from tillwise.schemas import EXPORT_SCHEMAS
from tillwise.session import default_settings, run_concurrently
from tillwise.sources import files, warehouse, workspace
from tillwise.sources.batches import NO_BATCH, BatchLog, CompactedLog, RestatedTable
from tillwise.sources.csv_files import read_csv, read_inferred_csv, write_csv
from tillwise.sources.csv_lines import read_lines
from tillwise.sources.csv_records import read_raw_csv
from tillwise.sources.tables import read_shop, create_small_df

PRODUCT_HEADER = "product_id,product_name,category,base_price"

# Minimal stub of a cluster session with no shared checkpoint directory configured.
CLUSTER_SESSION_STUB = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def test_csv_export_is_readable_by_standard_parser(spark, tmp_path):
    names = ['Bo "B", Jr.', "two\nlines", "back\\", " padded ", "#1", "李", "", None]
    df = create_small_df(
        spark, [(name, date(2023, 3, 5)) for name in names], "name string, day date"
    )
    write_csv(customers(spark, "replaced"), str(tmp_path / "out"))
    write_csv(df.repartition(2), str(tmp_path / "out"))
    actual = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            actual += [
                (record["name"], record["day"]) for record in csv.DictReader(file)
            ]
    assert sorted(actual) == sorted((name or "", "2023-03-05") for name in names)


@pytest.mark.parametrize(
    "header",
    ["product_id,category,product_name,base_price", "product_id,product_name,category"],
)
def test_read_csv_rejects_mismatched_header(spark, tmp_path, header):
    (tmp_path / "products.csv").write_text(f"{header}\nP,a,b,1\n")
    with pytest.raises(Py4JJavaError, match="CSV header"):
        read_csv(spark, str(tmp_path), EXPORT_SCHEMAS["products"]).collect()


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ["".join(chars) for chars in product('a", \t\n\r\\#\0\ufeff', repeat=3)]
    df = create_small_df(
        spark, [(text, text) for text in texts], "first string, last string"
    )
    write_csv(df, str(tmp_path))
    assert rows(read_csv(spark, str(tmp_path), df.schema)) == rows(df)


def test_read_csv_rejects_row_with_extra_field(spark, tmp_path):
    (tmp_path / "products.csv").write_text(f"{PRODUCT_HEADER}\nP,Kite,Toys,1,248\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_csv(spark, str(tmp_path), EXPORT_SCHEMAS["products"]).collect()


@pytest.mark.parametrize("block_bytes", ["700", "128m"])
def test_read_raw_csv_is_independent_of_partition_size(
    scattered, tmp_path, block_bytes
):
    texts = ["".join(chars) for chars in product('a",\n\r\\', repeat=3)] + [
        "\n" * 900,
        "\0 é",
    ]
    records = [(first, str(n), last) for n, (first, last) in enumerate(pairwise(texts))]
    with (tmp_path / "export.csv").open("w", encoding="utf-8-sig", newline="") as file:
        for index, record in enumerate([("first", "n", "last"), *records]):
            csv.writer(file, lineterminator=("\n", "\r\n")[index % 2]).writerow(record)
        file.write('  \t\r\n\n5" nail,,""\nends with",x,y')
    with settings_changed(
        scattered, {"spark.sql.files.maxPartitionBytes": block_bytes}
    ):
        partition_ids_df = (
            read_lines(scattered, str(tmp_path))
            .select(F.spark_partition_id())
            .distinct()
        )
        raw_df = read_raw_csv(scattered, str(tmp_path), ["first", "n", "last"])
        assert rows(raw_df) == sort_rows(
            [*records, ('5" nail', None, None), ('ends with"', "x", "y")]
        )
        assert block_bytes != "700" or partition_ids_df.count() > 1


@pytest.mark.parametrize(
    ("rest", "fault"),
    [
        ("P,Kite,Toys,1,248", "line 3: malformed record, expected 4"),
        ('P,"Kite\nred",Toys', "line 3: malformed record, expected 4"),
        (
            'P,"Kite,Toys,1\nQ,Ball,Toys,2',
            "line 3: malformed record, a quote is never closed",
        ),
        ('P,"Kite" red,Toys,1', "line 3: malformed record"),
    ],
)
def test_read_raw_csv_reports_file_and_line_of_malformed_record(
    spark, tmp_path, rest, fault
):
    (tmp_path / "products.csv").write_text(f"{PRODUCT_HEADER}\nO,Top,Toys,3\n{rest}\n")
    with pytest.raises(SparkRuntimeException, match=f"products.csv, {fault}"):
        read_raw_csv(spark, str(tmp_path), EXPORT_SCHEMAS["products"].names).count()


def test_schema_inference_keeps_text_columns_as_strings(spark, tmp_path):
    (tmp_path / "result.csv").write_text("cohort,size,share\n2023-01,7,0.5\n")
    assert rows(read_inferred_csv(spark, str(tmp_path), text=["cohort"])) == [
        ("2023-01", 7, 0.5)
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{name}{n}\r\n" for n in range(1, 501)))
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = rows(read_lines(spark, str(tmp_path)))
    expected = [(name, n, f"{name}{n}") for name in "ab" for n in range(1, 501)]
    assert [
        (Path(path).name, line_number, line) for path, line_number, line in actual
    ] == expected


def test_catalog_tables_are_overwritten_and_read_by_name(
    spark, small_shop, awkward_shop
):
    shop = read_shop(spark, awkward_shop)
    warehouse.save_shop(read_shop(spark, small_shop), "retail")
    assert dict(rows(warehouse.save_shop(shop, "retail")))["products"] == 24
    assert rows(warehouse.read_saved_shop(spark, "retail").orders) == rows(shop.orders)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_results(spark):
    def input_files_exist(df):
        return all(files.exists(spark, path) for path in df.inputFiles())

    existing_df = workspace.materialize(spark.range(3))
    step_results = {}

    def run_job():
        step_results.update(
            run_concurrently(
                spark, {"copy": lambda: workspace.materialize(existing_df)}
            )
        )
        return step_results["copy"]

    assert rows(workspace.materialize_job(spark, run_job)) == rows(existing_df)
    assert input_files_exist(existing_df) and not input_files_exist(
        step_results["copy"]
    )


def test_control_files_round_trip_unicode_text(spark, tmp_path):
    path = f"{tmp_path}/new folder/note.txt"
    assert files.read_text(spark, path) is None
    files.write_text(spark, path, "₱1\n")
    assert files.read_text(spark, path) == "₱1\n"
    assert files.list_names(spark, f"{tmp_path}/new folder") == ["note.txt"]


def test_batch_log_ignores_uncommitted_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.last_batch() == NO_BATCH
    log.write(0, spark.range(1))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    spark.range(5, 9).write.options(**no_success_marker).parquet(f"{tmp_path}/batch=1")
    assert (log.last_batch(), rows(log.read()), rows(log.at(1))) == (0, [(0,)], [])
    log.write(1, spark.range(7, 8))
    assert rows(log.through(1)) == [(0, 0), (7, 1)]


def test_compacted_log_reads_only_latest_generation(spark, tmp_path, short_generations):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    log = CompactedLog(spark, str(tmp_path), "id bigint", condense=sum_ids)
    for batch_id in range(6):
        log.write(batch_id, spark.range(batch_id, batch_id + 1))
        assert log.last_batch() == batch_id
    assert rows(log.read()) == [(4,), (5,), (0 + 1 + 2 + 3,)]
    assert all("generation=2" in path for path in log.read().inputFiles())


def test_selective_key_lookup_avoids_full_log_scan(spark, tmp_path):
    log = CompactedLog(spark, str(tmp_path), "id bigint", ordered_by="id")
    read_counts = []
    log.write(
        0, spark.range(400_000, numPartitions=2).selectExpr("id * 7919 % 400000 AS id")
    )
    log.write(1, spark.range(0, 400_000, 20_000))
    with counting_reads(spark, tmp_path, read_counts):
        assert log.touched_by(1, "id").count() == 40
    assert 40 <= read_counts[0] < 50_000


def test_restated_table_overwrites_and_clears_scopes(
    spark, tmp_path, short_generations
):
    schema = "day string, sale int"
    table = RestatedTable(spark, str(tmp_path), schema, scope=["day"])

    def restate(batch_id, sales, touched):
        days_df = create_small_df(spark, [(day,) for day in touched], "day string")
        table.restate(batch_id, create_small_df(spark, sales, schema), days_df)
        return rows(table.read())

    restate(0, [("Mon", 1), ("Mon", 2), ("Tue", 3), ("Wed", 4)], touched=[])
    assert restate(1, [("Mon", 5)], touched=["Mon", "Tue"]) == [("Mon", 5), ("Wed", 4)]
    assert restate(2, [("Tue", 6)], touched=["Wed"]) == [("Mon", 5), ("Tue", 6)]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    steps = {
        "fails": lambda: 1 / 0,
        "works": lambda: finished.append(spark.range(3).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps)
    assert finished == [3]


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
