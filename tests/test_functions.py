"""Tests for column expressions. All malformed text is synthetic."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_count_near, evaluate, quick_settings, rows
from tillwise.functions import dates, display, labels, numbers, text
from tillwise.functions.draws import RowRandom


def assert_maps(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_null_if_missing_matches_only_exact_markers(spark):
    unchanged_cases = {value: value for value in [" N/A", "none", "NAN", " ", "0"]}
    assert_maps(
        spark,
        text.null_if_missing,
        unchanged_cases | dict.fromkeys([*text.MISSING_MARKERS, None]),
    )


def test_strip_removes_all_surrounding_whitespace(spark):
    long_inner_whitespace = "a" + " " * 200_000 + "b"
    cases = {
        "\t a b\n": "a b",
        "\u00a0a\u2003": "a",
        " \t": "",
        None: None,
        long_inner_whitespace: long_inner_whitespace,
    }
    assert_maps(spark, text.strip, cases)


def test_title_case_capitalizes_each_letter_sequence(spark):
    samples = [
        "in-STORE",
        "won't say",
        "b2b",
        "ÉPICERIE",
        "a  b ",
        " x",
        "ΟΔΟΣ",
        "李a",
        "",
        "Gold",
    ]
    cases = {sample: sample.title() for sample in samples} | {"李a": "李a", None: None}
    assert_maps(spark, text.title_case, cases)


@quick_settings
@given(st.lists(st.text("aBé -'1\t", max_size=8), min_size=40, max_size=40))
def test_title_case_matches_python(spark, samples):
    assert evaluate(spark, text.title_case, samples) == [
        sample.title() for sample in samples
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "2.0": 2.0,
        " +2.5 ": 2.5,
        ".5": 0.5,
        "5.": 5.0,
        "12e0": 12.0,
        "-9.99E2": -999.0,
    }
    invalid_inputs = [
        "x",
        "NaN",
        "inf",
        "1d",
        "1f",
        "1,248",
        "0x1p3",
        "1e999",
        "1 2",
        ".",
        "",
        None,
    ]
    assert_maps(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_truncate_int_rounds_toward_zero(spark):
    assert_maps(spark, numbers.truncate_int, {3.9: 3, -1.5: -1, 1e12: None}, "double")


def test_round_to_money_rounds_scaled_double_half_to_even(spark):
    cases = {
        0.125: Decimal("0.12"),
        0.375: Decimal("0.38"),
        2.675: Decimal("2.68"),
        1e30: None,
    }
    assert_maps(spark, numbers.round_to_money, cases, "double")


@pytest.mark.parametrize("count", [1, 2, 8, 200_000_001])
def test_means_are_rounded_half_away_from_zero(spark, count):
    totals = [Decimal(total) for total in ("1", "-1", "0.25", "-0.01", "0", "1000000")]
    mean = partial(numbers.rounded_ratio, count=F.lit(count), places=2)
    expected = [
        float((total / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total in totals
    ]
    assert evaluate(spark, mean, totals, "decimal(28,2)") == expected


@pytest.mark.parametrize(
    "divide", [numbers.ratio, numbers.percent, numbers.rounded_percent]
)
def test_division_by_zero_returns_null(spark, divide):
    assert evaluate(
        spark, lambda denominator: divide(F.lit(5), denominator), [0], "bigint"
    ) == [None]


def test_parse_date_reads_slashes_as_month_first_and_dashes_as_day_first(spark):
    valid_inputs = [
        "2023-03-05",
        "2023-3-5",
        "03/05/2023",
        "3/5/2023",
        "05-03-2023",
        "2023/03/05",
    ]
    invalid_inputs = [
        "2023-02-30",
        "13/01/2023",
        "03/05/23",
        " 2023-03-05",
        "2023-03-05 10:00",
        "x",
        None,
    ]
    cases = dict.fromkeys(valid_inputs, date(2023, 3, 5)) | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(spark, partial(dates.parse_date, formats=dates.MIXED_FORMATS), cases)


def test_parse_date_rejects_unsupported_format(spark):
    with pytest.raises(ValueError, match="yyyy, M and d"):
        dates.parse_date(F.lit("2023"), ["yy-M-d"])


def test_month_indexes_count_calendar_months(spark):
    def get_next_month(date_col):
        return dates.month_label(dates.month_start(dates.month_index(date_col) + 1))

    cases = {date(2023, 1, 31): "2023-02", date(2023, 12, 1): "2024-01", None: None}
    assert_maps(spark, get_next_month, cases, "date")


def test_utc_day_ignores_session_time_zone(scattered):
    cases = {datetime(2024, 11, 1, 0, 30, tzinfo=UTC): date(2024, 11, 1)}
    assert_maps(scattered, dates.utc_day, cases, "timestamp")


def test_add_months_clamps_to_month_end():
    assert dates.add_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert dates.add_months(date(2024, 12, 1), 1) == date(2025, 1, 1)


def test_display_formatting_rounds_half_to_even(spark):
    money_cases = {
        "12344.50": "₱12,344",
        "12345.50": "₱12,346",
        "-1200": "₱-1,200",
        "-0.40": "₱0",
    }
    millions_cases = {
        "12300000": "₱12.30M",
        "1005000": "₱1.00M",
        "1234565000.01": "₱1234.57M",
    }
    for formatter, cases in (
        (display.format_money, money_cases),
        (display.format_millions, millions_cases),
    ):
        decimal_cases = {
            Decimal(amount): expected for amount, expected in cases.items()
        }
        assert_maps(spark, formatter, decimal_cases | {None: None}, "decimal(28,2)")
    assert_maps(spark, display.format_count, {1234567: "1,234,567"}, "bigint")


def test_classify_uses_first_matching_rule(spark):
    def classify_size(number):
        return labels.classify(
            {"large": number > 10, "some": number > 0}, default="none"
        )

    assert_maps(
        spark, classify_size, {11: "large", 10: "some", 0: "none", None: "none"}, "int"
    )


def test_map_values_returns_default_for_unknown_key(spark):
    look_up = partial(labels.map_values, mapping={"a": 1}, default=0)
    assert_maps(spark, look_up, {"a": 1, "A": 0, None: 0})


def test_random_draws_are_independent_across_purposes_and_seeds(spark):
    seed_purpose_pairs = [(1, "a"), (1, "b"), (2, "a")]
    bernoulli_cols = [
        RowRandom(seed, "id").chance(purpose, 0.5)
        for seed, purpose in seed_purpose_pairs
    ]
    outcome_counts = rows(spark.range(8000).groupBy(*bernoulli_cols).count(), "count")
    assert len(outcome_counts) == 8
    for (count,) in outcome_counts:
        assert_count_near(count, 1000)


def test_chance_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        RowRandom(1, "id").chance("fault", 1.5)
