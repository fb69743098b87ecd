import calendar
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from wellspark.functions.numeric import days_in_year, float_divide, is_positive
from wellspark.functions.text import base_name, zero_pad
from wellspark.functions.wells import api_number


def assert_computes(spark, function, schema, cases):
    """Check a column function against cases of the form ``(*arguments, expected)``."""
    input_df = spark.createDataFrame([case[:-1] for case in cases], schema)
    assert_same_rows(
        input_df.select("*", function(*map(F.col, input_df.columns))), cases
    )


def test_zero_pad_preserves_sign_and_never_truncates_or_trims(spark):
    cases = [
        ("1", "001"),
        ("", "000"),
        ("1234", "1234"),
        ("-1", "-01"),
        ("-", "-00"),
        ("1-", "01-"),
    ]
    cases += [(" 1", "0 1"), ("+1", "0+1"), ("é", "00é"), (None, None)]
    assert_computes(spark, lambda text: zero_pad(text, 3), "text string", cases)


def test_api_number_accepts_numeric_parts_and_propagates_nulls(spark):
    cases = [
        (1, 2, 0, "05-001-00002-00"),
        (123, 1234567, 10, "05-123-1234567-10"),
        (1, None, 0, None),
    ]
    assert_computes(
        spark, api_number, "county int, sequence bigint, sidetrack int", cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_follows_floating_point_rules(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    cases = [
        (1, 2, 0.5),
        (1, 0, inf),
        (-1, 0, -inf),
        (0, 0, nan),
        (None, 0, None),
        (1, None, None),
    ]
    assert_computes(session, float_divide, "a int, b int", cases)


def test_only_finite_numbers_above_zero_are_positive(spark):
    cases = [(1e-300, True), (0.0, False), (-1.0, False), (inf, False), (nan, False)]
    assert_computes(spark, is_positive, "value double", cases)


def test_days_in_year(spark):
    cases = [
        (year, 365 + calendar.isleap(year))
        for year in (-4, 0, 23, 1900, 2000, 2023, 2024, 10**9)
    ]
    assert_computes(spark, days_in_year, "year int", cases)


def test_base_name_handles_posix_and_windows_separators(spark):
    cases = [
        ("/a/b c.mdb", "b c.mdb"),
        ("C:\\a/b\\c", "c"),
        ("a\\b/c", "c"),
        ("c", "c"),
        ("a/", ""),
    ]
    assert_computes(spark, base_name, "path string", cases)
