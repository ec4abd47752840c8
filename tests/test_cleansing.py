"""Tests for parsing loosely typed source values. The malformed values are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealwright.operators import cleansing
from tests.support import at, collect_tuples

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_cleaner(spark, cleaner, values, as_json=False, **options) -> list:
    values_col = F.lit(
        [json.dumps(value) for value in values] if as_json else list(values)
    ).cast("array<string>")
    df = spark.range(1, numPartitions=1).select(
        F.explode(values_col).alias("the value")
    )
    if as_json:
        df = df.withColumn("the value", F.parse_json("the value"))
    return [row[0] for row in cleaner(df, ["the value"], **options).collect()]


def test_integers_truncate_toward_zero_and_invalid_values_become_null(spark):
    valid_cases = {
        "12.9": 12,
        "-12.9": -12,
        " 7 ": 7,
        "+007": 7,
        "1e3": 1000,
        "129E-1": 12,
        "0.99999999999999999999999": 0,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_values = [
        None,
        "",
        "null",
        "NaN",
        "inf",
        "12d",
        "12,5",
        "1 000",
        "0x1F",
        "7\n",
        "true",
        "٣",
        str(2**63),
        "1e999",
    ]
    assert apply_cleaner(spark, cleansing.clean_integers, valid_cases) == list(
        valid_cases.values()
    )
    assert apply_cleaner(spark, cleansing.clean_integers, invalid_values) == [
        None
    ] * len(invalid_values)
    assert apply_cleaner(spark, cleansing.clean_integers, ["x", "0"], default=5) == [
        5,
        0,
    ]


def test_amounts_round_to_four_decimal_places(spark):
    cases = {
        "1500.50": Decimal("1500.5"),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "1.5e2": Decimal(150),
        "1e16": None,
        "1,5": None,
        "NaN": None,
    }
    assert apply_cleaner(spark, cleansing.clean_amounts, cases) == list(cases.values())


@few_examples
@given(st.lists(st.decimals(-(10**15), 10**15, places=7), min_size=20, max_size=60))
def test_numeric_parsing_matches_exact_decimal_arithmetic(spark, numbers):
    texts = [str(number) for number in numbers]
    assert apply_cleaner(spark, cleansing.clean_integers, texts) == [
        int(number) for number in numbers
    ]
    expected = [number.quantize(Decimal("0.0001"), ROUND_HALF_UP) for number in numbers]
    assert apply_cleaner(spark, cleansing.clean_amounts, texts) == expected


def test_timestamps_preserve_wall_clock_time(spark):
    valid_cases = {
        "2025-03-01T01:30:00+03:00": at("2025-03-01 01:30"),
        "2025-03-01T01:30+03:00": at("2025-03-01 01:30"),
        "2025-03-01 01:30:15.25Z": at("2025-03-01 01:30:15.25"),
        "2025-03-01": at("2025-03-01"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30"),
    }
    invalid_values = [
        "2025",
        "2025-3-1",
        "2025-02-30",
        "01.03.2025",
        "Y",
        "",
        "2025-03-01T24:00",
        "2025-03-01T01",
        "0000-01-01",
    ]
    assert apply_cleaner(spark, cleansing.clean_timestamps, valid_cases) == list(
        valid_cases.values()
    )
    assert apply_cleaner(spark, cleansing.clean_timestamps, invalid_values) == [
        None
    ] * len(invalid_values)
    assert apply_cleaner(
        spark, cleansing.clean_timestamps, [*invalid_values, "+ab:cd"], to_utc=True
    ) == [None] * (len(invalid_values) + 1)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
            st.integers(-14 * 60, 14 * 60),
        ),
        min_size=20,
        max_size=60,
    )
)
def test_utc_conversion_applies_timezone_offset(spark, cases):
    texts = [
        local_time.replace(tzinfo=timezone(timedelta(minutes=offset))).isoformat()
        for local_time, offset in cases
    ]
    expected = [local_time - timedelta(minutes=offset) for local_time, offset in cases]
    assert (
        apply_cleaner(spark, cleansing.clean_timestamps, texts, to_utc=True) == expected
    )


def test_flags_distinguish_numbers_from_strings(spark):
    true_values = ["Y", "yes", "True", "1", True, 2, -0.5]
    false_values = ["N", "", " Y", "2", "null", 0, 0.0, False, None, [1], {"a": 1}]
    assert apply_cleaner(spark, cleansing.clean_flags, true_values, as_json=True) == [
        True
    ] * len(true_values)
    assert apply_cleaner(spark, cleansing.clean_flags, false_values, as_json=True) == [
        False
    ] * len(false_values)
    assert apply_cleaner(spark, cleansing.clean_flags, ["y", "2", None]) == [
        True,
        False,
        False,
    ]


def test_primary_value_uses_only_first_list_element(spark):
    values = [
        [{"VALUE": "a"}, {"VALUE": "b"}],
        [{"VALUE": ""}],
        [{}, {"VALUE": "b"}],
        [],
        "a",
        {"VALUE": "a"},
        None,
    ]
    assert apply_cleaner(spark, cleansing.primary_values, values, as_json=True) == [
        "a",
        "",
        None,
        None,
        None,
        None,
        None,
    ]


def test_fills_empty_values_with_defaults(spark):
    df = spark.sql(
        "VALUES (1, '', '', 0), (2, 'null', NULL, 7), (3, '0', 'EUR', NULL) AS t(id, title, money, sort)"
    )
    filled_df = cleansing.fill_empty(df, {"title": None, "money": "RUB", "sort": 500})
    assert collect_tuples(filled_df) == [
        (1, None, "RUB", 500),
        (2, "null", "RUB", 7),
        (3, "0", "EUR", 500),
    ]


def test_full_name_skips_missing_parts_without_trimming(spark):
    df = spark.sql(
        "VALUES ('A ', '', 'C'), (NULL, 'B', NULL), ('', NULL, '') AS t(name, second_name, last_name)"
    )
    assert collect_tuples(cleansing.with_full_name(df), "full_name") == [
        ("A  C",),
        ("B",),
        (None,),
    ]
