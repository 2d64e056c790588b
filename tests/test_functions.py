"""Edge cases of the column functions on small rows built here."""

import datetime

import pytest

from parcelwise.functions import (
    log1p_clipped,
    month_start,
    next_month_number,
    normalize_headers,
    normalize_key,
    parse_currency,
    parse_decimal,
    parse_integral,
    parse_issue_date,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_normalize_key_strips_unicode_space_and_upper_cases(spark):
    df = one_col(spark, ["\ta ", "  ", None, " Val-des-Érables ", "o'hara "])
    got = [r[0] for r in df.select(normalize_key("x")).collect()]
    assert got == ["A", "", None, "VAL-DES-ÉRABLES", "O'HARA"]


def test_normalize_key_missing_sentinel(spark):
    got = one_col(spark, [None]).select(normalize_key("x", missing="NAN")).first()[0]
    assert got == "NAN"


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` Permit Date ` int, `A  B` int")
    assert normalize_headers(df).columns == ["permit_date", "a__b"]


@pytest.mark.parametrize("text,expected", [
    ("12.5", 12.5), (" 12 ", 12.0), ("1e3", 1000.0), ("-5", -5.0), (".5", 0.5), ("+7.", 7.0),
    ("(5)", None), ("nan", None), ("inf", None), ("1d", None), ("0x1p3", None), ("1_000", None),
    ("$5", None), ("abc", None), ("", None), (None, None),
])
def test_parse_decimal(spark, text, expected):
    assert one_col(spark, [text]).select(parse_decimal("x")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("$1,250,000.50", 1250000.5), ("$", None), ("N/A", None), ("see attached", None), ("1234567", 1234567.0),
])
def test_parse_currency(spark, text, expected):
    assert one_col(spark, [text]).select(parse_currency("x")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2021", 2021), ("2021.0", 2021), ("13", 13), ("0", 0), ("3.5", None), ("", None), (None, None), ("x", None),
])
def test_parse_integral(spark, text, expected):
    assert one_col(spark, [text]).select(parse_integral("x")).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2021-03-05", datetime.datetime(2021, 3, 5)),
    ("2021-03-05 14:02:11", datetime.datetime(2021, 3, 5, 14, 2, 11)),
    ("2021/3/5", datetime.datetime(2021, 3, 5)),
    ("2019/10/17", datetime.datetime(2019, 10, 17)),
    (" 2021-03-05 ", datetime.datetime(2021, 3, 5)),
    ("2021-02-30", None), ("0000-00-00", None), ("07/15/2020", None), ("20200715", None),
    ("TBD", None), ("", None), (None, None), ("2021-3-5", None), ("2021-03-05 25:00:00", None),
])
def test_parse_issue_date(spark, text, expected):
    assert one_col(spark, [text]).select(parse_issue_date("x")).first()[0] == expected


def test_issue_date_type_is_timestamp_ntz(spark):
    assert one_col(spark, ["2021-03-05"]).select(parse_issue_date("x")).schema[0].dataType.typeName() == "timestamp_ntz"


def test_month_start_and_next_month(spark):
    df = spark.createDataFrame([(2021, 13), (2021, 12), (None, 3), (2020, 0)], "y long, m long")
    got = df.select(month_start("y", "m"), next_month_number("m")).collect()
    assert [r[0] for r in got] == [None, datetime.date(2021, 12, 1), None, None]
    assert got[1][1] == 1


def test_log1p_clipped_keeps_nulls(spark):
    got = [r[0] for r in one_col(spark, [-5.0, 0.0, None], "double").select(log1p_clipped("x")).collect()]
    assert got == [0.0, 0.0, None]


def test_parsers_stay_in_codegen(spark):
    df = one_col(spark, ["1"]).select(parse_currency("x"), parse_issue_date("x"), normalize_key("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
