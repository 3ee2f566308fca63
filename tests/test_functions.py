import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.functions.dates import (
    clean_date,
    timestamp_literal,
    utc_date,
    utc_month,
    utc_week,
    is_within_interval,
)
from playtally.functions.durations import parse_duration_seconds
from playtally.functions.numbers import clean_number, weighted_mean
from playtally.functions.text import fill_key, fold, tidy
from tests.support import assert_rows_equal, at, create_df

NUMERIC_CLEANING_CASES = {
    "85.5": 85.5,
    "90%": 90,
    "007": 7,
    ".5": 0.5,
    "5.": 5,
    "1,234": 1234,
    "{'N': '77'}": 77,
    "1,5": 15,
    "-5": 5,
    "3:45": 345,
    "1h 30m": 130,
    "1e3": 13,
    "approx. 5": 0.5,
    "9" * 400: float("inf"),
    **dict.fromkeys(["3.5 min.", "1.2.3", ".", "NaN", "Infinity", "٣", "", None]),
}


def apply_to_values(spark, function, values, data_type="string"):
    return create_df(spark, zip(values), f"value {data_type}").select(
        "value", function(F.col("value")).alias("result")
    )


def test_clean_date_parses_only_valid_dates_in_supported_formats(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "03/01/2023": date(2023, 1, 3)}
    expected |= dict.fromkeys(
        [
            "2023-02-29",
            "01/13/2023",
            "0000-00-00",
            "2023-1-3",
            "2023",
            "2023-01-03\n",
            "",
            None,
        ]
    )
    assert_rows_equal(apply_to_values(spark, clean_date, expected), expected.items())


def test_clean_number_keeps_only_digits_and_decimal_points(spark):
    assert_rows_equal(
        apply_to_values(spark, clean_number, NUMERIC_CLEANING_CASES),
        NUMERIC_CLEANING_CASES.items(),
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("0123456789.-e \n"), min_size=30, max_size=60))
def test_clean_number_matches_python_reference(spark, texts):
    def reference_clean_number(text):
        cleaned = re.sub("[^0-9.]", "", text)
        return float(cleaned) if cleaned.count(".") < 2 and cleaned.strip(".") else None

    assert_rows_equal(
        apply_to_values(spark, clean_number, texts),
        [(text, reference_clean_number(text)) for text in texts],
    )


def test_parse_duration_converts_units_to_seconds(spark):
    parsed_cases = {
        "3:45": 225,
        "1:00:05": 3605,
        "2.5 min.": 150,
        "1500 ms": 1.5,
        "2h": 7200,
        "299,5": 299.5,
    }
    parsed_cases |= {"approx. 50": 50, "7s": 7, " 163 sec ": 163, "12": 12}
    parsed_cases |= {
        "1h 30m": 5400,
        "3m 45s": 225,
        "1h2min3sec": 3723,
        "2m 5": 125,
        "1e2": 100,
        "1.5E+2 s": 150,
    }
    parsed_cases |= {"١٩٤": 194}
    fallback_cases = {
        "1,234": 1234,
        "3:75": 375,
        "-40": 40,
        "1.2.3": None,
        "min": None,
        "": None,
        None: None,
    }
    expected = parsed_cases | fallback_cases
    assert_rows_equal(
        apply_to_values(spark, lambda _: parse_duration_seconds("value"), expected),
        expected.items(),
    )


def test_weighted_mean_ignores_weights_of_null_values(spark):
    df = create_df(
        spark,
        [("a", 1.0, 3), ("a", 5.0, 1), ("a", None, 9), ("b", None, 2)],
        "k string, v double, w int",
    )
    assert_rows_equal(
        df.groupBy("k").agg(weighted_mean("v", "w")), [("a", 2.0), ("b", None)]
    )


def test_fold_only_lowercases_and_strips_diacritics(spark):
    texts = [
        "Rosalía",
        "Rosalía ",
        "İSTANBUL",
        "ΟΔΟΣ",
        "Łódź",
        "Straße",
        "ﬁn",
        "ガ",
        "한",
        "Й🎸",
        "",
    ]

    def reference_fold(text):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        ).lower()

    assert_rows_equal(
        apply_to_values(spark, fold, [*texts, None]),
        [*((text, reference_fold(text)) for text in texts), (None, None)],
    )


def test_tidy_lowercases_and_trims_only_spaces(spark):
    assert_rows_equal(
        apply_to_values(spark, tidy, ["  A b ", "\tA"]),
        [("  A b ", "a b"), ("\tA", "\ta")],
    )


def test_fill_key_replaces_missing_keys_with_zero(spark):
    keys_df = create_df(spark, zip([None, "", "None", "007", " "]), "key string")
    filled_df = keys_df.select(
        fill_key("key").alias("plain"), fill_key("key", ["", "None"]).alias("marked")
    )
    assert_rows_equal(
        filled_df, [("0", "0"), ("0", "0"), ("None", "0"), ("007", "007"), (" ", " ")]
    )


def test_date_truncation_uses_utc(spark):
    timestamps_df = create_df(
        spark,
        zip([at("2024-03-31T23:59:59.999999"), at("1969-12-31T23:59:59.5"), None]),
        "t timestamp",
    )
    assert_rows_equal(
        timestamps_df.select(utc_date("t"), utc_week("t"), utc_month("t")),
        [
            (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1)),
            (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
            (None, None, None),
        ],
    )


def test_is_within_interval_includes_both_bounds(spark):
    noon = at("2024-01-01T12:00")
    expected = {
        at("2024-01-01T11:00"): True,
        at("2024-01-01T13:00"): True,
        at("2024-01-01T13:00:00.000001"): False,
    }
    result_df = apply_to_values(
        spark,
        lambda value: is_within_interval(
            value, timestamp_literal(noon), timedelta(hours=1)
        ),
        expected,
        "timestamp",
    )
    assert_rows_equal(result_df, expected.items())


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        timestamp_literal(datetime(2024, 7, 15))
