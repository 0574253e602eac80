"""End-to-end tests for the file-based jobs, using synthetic dirty exports."""

import csv
from itertools import cycle
from pathlib import Path

import pytest

from tests import support
from tests.support import assert_count_near, counting_reads, rows, stopping_at
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.plans import analysis, charts, generate, load, queries
from tillwise.plans.dashboard import Dashboard
from tillwise.plans.end_to_end import run_pipeline
from tillwise.schemas import REPORT_DATE
from tillwise.sources.tables import read_shop, read_table
from tillwise.synthesis.dimensions import generate_sample_catalog

EXPORTS = {
    "customers": [
        "customer_id,full_name,email,phone,gender,region,channel,tier,signup_date",
        'A,"Ana\n""Annie"", Jr.",,,,,,gold,2022-01-01',
        "A,Ana,,,,,,silver,2022-01-01",
        "B,Bo,,,,,,,",
        "B,Bo,N/A,,,,,,",
        ",Nobody,,,,,,,",
        ",,,,,,,,",
    ],
    "products": [
        "product_id,product_name,category,base_price",
        "P,007,Toys,10",
        "P,007,Toys,10",
    ],
    "orders": [
        "order_id,order_date,customer_id,product_id,quantity,unit_price,discount,status",
        "O1,2023-01-05,A,P,1,4000,0,Completed",
        "O1,2023-01-05,A,P,1,4000,0,Completed",
        "O2,02/05/2023,A,P,1,-999,,Completed",
        "O3,05-04-2023,A,P,,4000,0,Completed",
        "O4,2024/09/30,B,P,1,4000,0.5,Completed",
        "O5,2024-09-30,B,P,2,4000,0,Returned",
        "O6,2024-09-30,,P,1,4000,0,Completed",
    ],
}
EXPECTED_LOAD_SUMMARY = [
    ("customers", 6, 4, 2, 4, None),
    ("orders", 7, 5, 2, 5, 22000.0),
    ("products", 2, 2, 0, 2, None),
]


def write_exports(export_dir):
    for name, lines in EXPORTS.items():
        (export_dir / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(export_dir)


@pytest.fixture
def source(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"))


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Return the directory and result of a run resumed after its load, with reloading disabled."""
    run_dir = tmp_path_factory.mktemp("chain")
    args = (
        spark,
        write_exports(run_dir),
        f"{run_dir}/tables",
        f"{run_dir}/out",
        REPORT_DATE,
    )
    with stopping_at(load, "key_dimensions"):
        run_pipeline(*args)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(load, "clean_and_load")
        return run_dir, rows(run_pipeline(*args))


def read_exported_rows(export_dir):
    records = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def read_report_lines(path):
    return [
        " ".join(line.split()) for line in path.read_text(encoding="utf-8").splitlines()
    ]


@pytest.mark.parametrize(
    "line_ends", [["\r\n"], ["\n", "\r\n", "\r\n"], ["\r\n", "\n \n"]]
)
def test_load_handles_mixed_line_endings(spark, chain, tmp_path, line_ends):
    for name, lines in EXPORTS.items():
        text = "".join(line + end for line, end in zip(lines, cycle(line_ends)))
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    assert (
        rows(load.clean_and_load(spark, str(tmp_path), f"{tmp_path}/tables"))
        == EXPECTED_LOAD_SUMMARY
    )
    for name in load.TARGET_TABLES.values():
        actual, expected = (
            read_table(spark, f"{d}/tables", name) for d in (tmp_path, chain[0])
        )
        assert rows(actual) == rows(expected)


def test_report_lists_every_category(spark, tmp_path):
    categories = {f"P{n}": f"category{n}" for n in range(60)}
    data_dir = support.store_tables(
        tmp_path,
        shop_orders=support.orders(spark, *({"product_id": id_} for id_ in categories)),
        shop_products=support.products(spark, **categories),
        shop_customers=support.customers(spark, "C"),
    )
    queries.analyze_and_export(spark, data_dir, location=f"{data_dir}/out")
    labels = {
        line.split(" ")[0]
        for line in read_report_lines(tmp_path / "out" / analysis.REPORT_NAME)
    }
    assert labels >= set(categories.values())


@pytest.mark.parametrize("shop", ["awkward_shop", "empty_shop"])
def test_overall_summary_scans_active_customers_once(
    spark, request, shop, tmp_path, monkeypatch
):
    data_dir = request.getfixturevalue(shop)
    summary_rows = []
    reads = []

    def capture_summary(spark, path, title, sections):
        with counting_reads(spark, tmp_path, reads):
            summary_rows.extend(rows(cast_decimals_to_double(sections["Overall"])))

    monkeypatch.setattr(analysis, "write_report", capture_summary)
    analysis.analyze_and_export(spark, data_dir, f"{tmp_path}/out", REPORT_DATE)
    expected = queries.overall_summary(spark, data_dir).first()
    assert summary_rows == [tuple(expected)]
    assert reads[0] <= 1.5 * expected.active_customers


def test_resumed_pipeline_counts_each_order_once(chain):
    assert chain[1] == [("Needs Attention", 2, 4, 14000.0, 1, 1)]


def test_rows_with_null_or_duplicate_ids_are_quarantined(spark, chain):
    def read_ids(table_name):
        return [
            row[0] for row in rows(read_table(spark, f"{chain[0]}/tables", table_name))
        ]

    assert read_ids("set_aside_customers") == [None, "A"]
    assert read_ids("set_aside_products") == ["P"]


def test_cleaning_and_analysis_reports_contain_expected_metrics(chain):
    cleaning_lines = read_report_lines(chain[0] / "tables" / load.REPORT_NAME)
    assert {"orders sentinel_prices 1", "orders missing_customer 1"} <= set(
        cleaning_lines
    )
    analysis_lines = read_report_lines(chain[0] / "out" / analysis.REPORT_NAME)
    assert {"2023-01 100.00 100.00", "2024-09 100.00 N/A"} <= set(analysis_lines)
    assert analysis_lines[-1] == "14,000.00 2 4 3,500.00 1 1"


def test_chart_series_preserve_exported_labels(spark, chain, tmp_path):
    series = rows(charts.write_chart_series(spark, f"{chain[0]}/out", str(tmp_path)))
    assert len(list(tmp_path.iterdir())) == 6
    assert {
        ("top_products", "007", "total_revenue", 14000.0),
        ("category_revenue", "Toys", "share_pct", 100.0),
        ("cohort_heatmap", "2023-01", "m1", 100.0),
        ("cohort_heatmap", "2023-01", "m2", 0.0),
    } <= set(series)


def test_exports_are_sorted_and_unchanged_by_failed_analysis(
    scattered, awkward_shop, tmp_path
):
    analysis.analyze_and_export(scattered, awkward_shop, str(tmp_path), REPORT_DATE)
    before = read_exported_rows(tmp_path / "rfm_scores")
    spend = [float(record["monetary"]) for record in before]
    assert len(spend) > 50 and spend == sorted(spend, reverse=True)
    with stopping_at(analysis, "analyze_customers"):
        analysis.analyze_and_export(scattered, awkward_shop, str(tmp_path), REPORT_DATE)
    assert read_exported_rows(tmp_path / "rfm_scores") == before


def test_dashboard_filters_do_not_rescan_orders(spark, small_shop):
    dashboard = Dashboard(read_shop(spark, small_shop), REPORT_DATE)
    segments = dashboard.select_segments(["Lost", "lost"])
    at_risk = dashboard.select_statuses(["At Risk"])
    assert rows(segments, "rfm_segment") == [("Lost",)]
    assert set(rows(at_risk, "Status")) == {("At Risk",)}
    for panel in (
        segments,
        at_risk,
        dashboard.categories,
        dashboard.cohorts,
        dashboard.top_products,
    ):
        assert rows(panel) and not any(
            "shop_orders" in path for path in panel.inputFiles()
        )


def test_generated_exports_match_fault_rates_and_are_loadable(spark, tmp_path):
    export_dir = f"{tmp_path}/exports"
    generate.generate_exports(
        generate_sample_catalog(spark), 10_000, seed=77, output=export_dir
    )
    counts = {
        (table, name): n
        for table, name, n in rows(generate.count_faults(spark, export_dir))
    }
    assert [counts[table, "rows"] for table in EXPORTS] == [10_000, 25, 30_000]
    expected_rates = {
        ("customers", "empty_region"): 0.04,
        ("customers", "unknown_tier"): 0.03,
        ("customers", "empty_phone"): 0.05,
        ("customers", "blank"): 0.0075,
        ("orders", "sentinel_price"): 0.05,
        ("orders", "empty_quantity"): 0.04,
        ("orders", "empty_customer"): 0.03,
        ("orders", "blank"): 1 / 240,
        ("orders", "repeat"): 0.0025,
        ("orders", "month_first"): 1 / 3,
        ("orders", "day_first"): 1 / 3,
    }
    for (table, fault), rate in expected_rates.items():
        assert_count_near(counts[table, fault], rate * counts[table, "rows"])

    load_summary = load.clean_and_load(spark, export_dir, f"{tmp_path}/tables")
    exported_orders = read_exported_rows(Path(export_dir, "orders.csv"))
    assert dict(rows(load_summary, "table_name", "loaded_rows")) == {
        "customers": 10_000 - counts["customers", "blank"],
        "products": 25,
        "orders": len(
            {record["order_id"] for record in exported_orders if record["customer_id"]}
        ),
    }
