"""Tests for the cleaning rules on hand-written rows. All malformed text is synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import counting_reads, customers, export, rows
from tillwise.cleaning import audit, exports, integrity, quarantine
from tillwise.schemas import CUSTOMER_COLUMNS
from tillwise.sources.tables import read_table, replace_table, create_small_df

VALID_ORDER = {
    "customer_id": "C",
    "product_id": "P",
    "quantity": "1",
    "unit_price": "10",
}


def raw_orders(spark, *records):
    """Build raw orders with valid defaults and unique IDs, applying each record as overrides."""
    order_records = (
        VALID_ORDER | {"order_id": f"O{n}"} | record for n, record in enumerate(records)
    )
    return export(spark, "orders", *order_records)


def get_cleaned_values(spark, column, *records):
    result = exports.clean_orders(raw_orders(spark, *records))
    return [value for _, value in rows(result, "order_id", column)]


def test_clean_customers_normalizes_labels_and_fills_defaults(spark):
    dirty_values = {
        "gender": "  ",
        "channel": "\tin-STORE",
        "tier": "gold ",
        "signup_date": "2023-3-5",
    }
    raw_df = export(
        spark, "customers", {"customer_id": "A", "phone": "nan"} | dirty_values
    )
    defaults = ("no-email@unknown.com", "N/A", "", "Unknown")
    expected = ("A", None, *defaults, "In-Store", "Gold", date(2023, 3, 5))
    assert rows(exports.clean_customers(raw_df)) == [expected]


def test_customers_are_deduplicated_after_null_conversion_and_before_label_normalization(
    spark,
):
    near_duplicates = [
        {"gender": "F", "tier": tier} for tier in (None, "N/A", "UNKNOWN", "bronze")
    ]
    raw_df = export(spark, "customers", {}, {"email": ""}, *near_duplicates)
    assert rows(exports.clean_customers(raw_df), "tier") == [("Bronze",)] * 3


def test_clean_products_keeps_duplicates_and_negative_prices(spark):
    product = {"product_id": "P", "base_price": "-999"}
    raw_df = export(
        spark, "products", product, product, {"base_price": "tbd"}, {"category": "NA"}
    )
    result = rows(exports.clean_products(raw_df), "product_id", "base_price")
    assert result == [(None, None), ("P", -999.0), ("P", -999.0)]


def test_overall_median_includes_imputed_prices(spark):
    prices = [("A", "10"), ("A", "20"), ("A", None), ("B", "100"), ("C", "-999.0")]
    records = [
        {"product_id": product, "unit_price": price} for product, price in prices
    ]
    assert get_cleaned_values(spark, "unit_price", *records) == [10, 20, 15, 100, 17.5]
    assert rows(audit.summarize_price_imputation(raw_orders(spark, *records))) == [
        ("A", 2, 1, 15.0, 15.0),
        ("B", 1, 0, 100.0, 100.0),
        ("C", 0, 1, None, 17.5),
    ]


def test_median_includes_orders_with_null_customer_id(spark):
    records = [{"customer_id": None}, {"unit_price": "30"}, {"unit_price": "-999"}]
    assert get_cleaned_values(spark, "unit_price", *records) == [30, 20]


def test_quantities_are_imputed_before_truncation(spark):
    records = [{"quantity": quantity} for quantity in ("3.5", "4.5", "two")]
    assert get_cleaned_values(spark, "quantity", *records) == [3, 4, 4]


def test_clean_orders_derives_revenue_and_date_parts_regardless_of_status(spark):
    returned_order = {
        "order_date": "05-11-2023",
        "quantity": "3",
        "discount": ".1",
        "status": "Returned",
    }
    result = exports.clean_orders(
        raw_orders(spark, returned_order, {"unit_price": "-998"})
    )
    assert rows(result, "revenue", "order_month", "order_quarter", "order_year") == [
        (Decimal(-998), None, None, None),
        (Decimal(27), 11, 4, 2023),
    ]


def test_duplicate_orders_with_different_date_formats_are_kept_and_reported(spark):
    records = [
        {"order_id": "O", "order_date": day} for day in ("2023-03-05", "3/5/2023") * 2
    ]
    resubmitted_df = integrity.find_resubmitted_orders(
        exports.clean_orders(raw_orders(spark, *records))
    )
    assert rows(resubmitted_df, "order_id", "copies", "surplus_revenue") == [
        ("O", 2, 10)
    ]


def test_quarantine_records_reasons_and_overwrites_previous_run(spark, tmp_path):
    missing_keys = {"order_id": "O", "customer_id": "NULL"}
    raw_df = export(
        spark,
        "orders",
        VALID_ORDER,
        {},
        {"status": ""},
        {"customer_id": "C"},
        *[missing_keys] * 3,
    )
    quarantine.quarantine_orders(raw_df, str(tmp_path))
    reason_counts = (
        quarantine.quarantine_orders(raw_df, str(tmp_path)).groupBy("reason").count()
    )
    assert dict(rows(reason_counts)) == {
        "blank": 2,
        "duplicate": 2,
        "no_customer": 1,
        "no_product": 1,
    }


def test_malformed_lines_are_quarantined_verbatim(spark, tmp_path):
    raw_lines = [
        "\ufeff" + ",".join(CUSTOMER_COLUMNS),
        'A,"open,,,,,,,',
        'B,"Bo ""B"", Jr.",a"b,N/A,,,,,',
        "",
        "C, short\\",
        ",,,,,,,,,",
    ]
    numbered_lines = [
        ("f", line_no, line) for line_no, line in enumerate(raw_lines, start=1)
    ]
    lines_df = create_small_df(
        spark, numbered_lines, "file_name string, line_no int, line string"
    )
    quarantine.ingest_customer_lines(lines_df, str(tmp_path))
    ingested_df = read_table(spark, str(tmp_path), "branch_customers")
    assert rows(
        ingested_df, "verdict", "customer_id", "full_name", "email", "phone"
    ) == [
        ("ok", "B", 'Bo "B", Jr.', 'a"b', "N/A"),
        ("short", "C", " short\\", None, None),
    ]
    assert rows(read_table(spark, str(tmp_path), "quarantined_lines")) == [
        ("f", 2, "bad_quote", raw_lines[1]),
        ("f", 6, "wide", raw_lines[5]),
    ]


def test_split_by_unique_key_preserves_all_rows(scattered):
    gold_df = customers(scattered, "A", "A", "B", None, tier="Gold")
    input_df = gold_df.union(customers(scattered, "A", tier="Silver"))
    unique_df, rejected_df = integrity.split_by_unique_key(input_df, "customer_id")
    assert rows(unique_df, "customer_id", "tier") == [("A", "Gold"), ("B", "Gold")]
    assert rows(rejected_df, "customer_id", "tier") == [
        (None, "Gold"),
        ("A", "Gold"),
        ("A", "Silver"),
    ]


def test_split_by_unique_key_handles_nulls_duplicates_and_empty_input(spark):
    expected_rejected = [
        (None, None),
        (None, None),
        (None, "x"),
        ("A", None),
        ("A", "x"),
    ]
    input_df = create_small_df(
        spark, [("", ""), ("A", None), *expected_rejected], "id string, name string"
    )
    unique_df, rejected_df = integrity.split_by_unique_key(input_df, "id")
    assert (rows(unique_df), rows(rejected_df)) == (
        [("", ""), ("A", None)],
        expected_rejected,
    )
    assert [
        rows(df) for df in integrity.split_by_unique_key(input_df.limit(0), "id")
    ] == [[], []]


def test_split_by_unique_key_scans_input_at_most_four_times(spark, tmp_path):
    row_count, read_counts = 1000, []
    input_df = replace_table(
        spark.range(row_count).selectExpr("id % 990 AS key", "id"), str(tmp_path), "t"
    )
    with counting_reads(spark, tmp_path, read_counts):
        split_counts = [
            len(rows(df)) for df in integrity.split_by_unique_key(input_df, "key")
        ]
    assert split_counts == [990, 10] and read_counts[0] <= 4 * row_count
