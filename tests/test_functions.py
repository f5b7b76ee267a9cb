"""Tests comparing calendar and text column expressions with their Python equivalents."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from shelfledger.functions.calendar import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    date_dimension_columns,
    date_from_id,
    to_local_date,
    epoch_to_utc_timestamp,
    week_start,
)
from shelfledger.functions.text import normalize_for_matching, strip_tags, words
from shelfledger.session import create_small_dataframe
from tests.support import make_date_rows, collect_records


def evaluate_expression(spark, data_type: str, inputs, expression: Column) -> dict:
    """Evaluate an expression over the ``value`` column and return a mapping from each input to its result."""
    input_df = create_small_dataframe(
        spark, [(value,) for value in inputs], f"value {data_type}"
    )
    return {
        row["value"]: row["result"]
        for row in collect_records(input_df.withColumn("result", expression))
    }


def test_date_dimension_columns_handle_leap_days_and_year_boundaries(spark):
    expected = make_date_rows(dt.date(2019, 12, 20), 1900) + make_date_rows(
        dt.date(1900, 1, 1), 70
    )
    dates_df = create_small_dataframe(
        spark, [(row["date"],) for row in expected], "value date"
    )
    assert (
        collect_records(dates_df.select(date_dimension_columns(col("value"))))
        == expected
    )


def test_epoch_to_utc_timestamp_converts_only_years_1900_to_9999(spark):
    expected = {
        -1: dt.datetime(1969, 12, 31, 23, 59, 59),
        1730613600: dt.datetime(2024, 11, 3, 6),
        MIN_EPOCH_SECONDS: dt.datetime(1900, 1, 1),
        MAX_EPOCH_SECONDS: dt.datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            [
                MIN_EPOCH_SECONDS - 1,
                MAX_EPOCH_SECONDS + 1,
                1735000000000,
                -(2**63),
                None,
            ]
        ),
    }
    assert (
        evaluate_expression(
            spark, "bigint", expected, epoch_to_utc_timestamp(col("value"))
        )
        == expected
    )


def test_to_local_date_handles_dst_transitions(spark):
    expected = {
        dt.datetime(2024, 11, 3, 4, 30): dt.date(2024, 11, 3),
        dt.datetime(2024, 11, 4, 4): dt.date(2024, 11, 3),
    }
    assert (
        evaluate_expression(
            spark,
            "timestamp_ntz",
            expected,
            to_local_date(col("value"), lit("America/New_York")),
        )
        == expected
    )


def test_date_from_id_returns_null_for_invalid_dates(spark):
    expected = {
        20240229: dt.date(2024, 2, 29),
        **dict.fromkeys([20230229, 20241301, 2024, -20240101, 2**40, None]),
    }
    assert (
        evaluate_expression(spark, "bigint", expected, date_from_id(col("value")))
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = dict.fromkeys(
        [dt.date(2024, 12, 30), dt.date(2025, 1, 5)], dt.date(2024, 12, 30)
    )
    assert (
        evaluate_expression(spark, "date", expected, week_start(col("value")))
        == expected
    )


def test_normalize_for_matching_changes_only_case_whitespace_and_unicode_form(spark):
    expected = {
        " TRÀ\t\r\n Đá ": "trà đá",
        unicodedata.normalize("NFD", "Trà Đá"): "trà đá",
        "tra da!": "tra da!",
        "no break": "no break",
        " \n": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, "string", expected, normalize_for_matching(col("value"))
        )
        == expected
    )


def test_words_tokenizes_full_text_after_stripping_tags(spark):
    long_text = "<p class='x'>" + "Ấm " * 30_000 + "<b>X2</b>, end"
    expected = {
        long_text: ["ấm"] * 30_000 + ["x2", "end"],
        "1 < 2 > 0": ["1", "2", "0"],
        None: [],
    }
    assert (
        evaluate_expression(spark, "string", expected, words(strip_tags(col("value"))))
        == expected
    )
