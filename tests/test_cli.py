"""Tests for the command-line interface."""

import pytest

from tests.support import assert_matches_sql, rows
from tillwise.cli import main
from tillwise.definitions import load_definition
from tillwise.registry import get_queries
from tillwise.sources.csv_files import read_inferred_csv
from tillwise.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("spark")


def test_pipeline_runs_end_to_end_from_generate_to_charts(tmp_path, capsys):
    exports_dir, tables_dir, results_dir = (
        f"{tmp_path}/{name}" for name in ("exports", "tables", "results")
    )
    main(["generate", exports_dir, "--size", "200"])
    main(["load", exports_dir, tables_dir])
    main(["analyze", tables_dir, results_dir, "--as-of", "2024-10-01"])
    main(["charts", results_dir, f"{tmp_path}/series"])
    stdout = capsys.readouterr().out
    for word in ("unknown_tier", "removed_rows", "control_total", "avg_frequency"):
        assert word in stdout


def test_dashboard_from_published_database_matches_sql_definition(
    spark, awkward_shop, tmp_path
):
    jdbc_url = "jdbc:derby:memory:published;create=true"
    main(["publish", awkward_shop, jdbc_url])
    main(["dashboard", jdbc_url, str(tmp_path), "--as-of", "2024-10-01"])
    snapshot_df = read_table(spark, str(tmp_path), "snapshot")
    assert_matches_sql(snapshot_df, load_definition("dashboard_snapshot"), awkward_shop)
    assert len(list(tmp_path.iterdir())) == 7


def test_save_rejects_existing_output_path(small_shop, tmp_path):
    with pytest.raises(SystemExit, match="exists"):
        main(["query", small_shop, "sales_kpis", "--save", str(tmp_path)])


def test_query_uses_as_of_date_and_saves_result(spark, small_shop, tmp_path):
    output_path = f"{tmp_path}/alert.csv"
    main(
        [
            "query",
            small_shop,
            "churn_alert",
            "--as-of",
            "2020-01-01",
            "--save",
            output_path,
        ]
    )
    assert rows(read_inferred_csv(spark, output_path)) == [(0, 0)]


def test_query_rejects_unsupported_option(small_shop):
    with pytest.raises(SystemExit, match="sales_kpis takes no seed"):
        main(["query", small_shop, "sales_kpis", "--seed", "1"])


def test_sql_accepts_named_parameters(spark, awkward_shop, tmp_path):
    statement = "SELECT product_id FROM products WHERE product_id = :id"
    main(
        [
            "sql",
            awkward_shop,
            statement,
            "--set",
            "id",
            "P7",
            "--save",
            f"{tmp_path}/found",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/found")) == [("P7",)]


def test_ingest_reports_line_counts_by_verdict(spark, tmp_path):
    # Synthetic input: one line with too few fields and one with an unclosed quote.
    (tmp_path / "branch.csv").write_text('A,Ana\nB,"Bo\n')
    main(
        [
            "ingest",
            f"{tmp_path}/branch.csv",
            f"{tmp_path}/tables",
            "--save",
            f"{tmp_path}/found",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/found")) == [
        ("bad_quote", 1),
        ("short", 1),
    ]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    listed_names = {
        line.split()[0] for line in capsys.readouterr().out.splitlines() if line
    }
    assert get_queries().keys() <= listed_names
