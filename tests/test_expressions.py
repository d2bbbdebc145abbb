"""Column expressions: number and date parsing, yes/no tokens, the t-test p-value, skewness."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tabsight.functions.coerce import parse_number, parse_timestamp, strip_ws, yes_no
from tabsight.operators.profile import numeric_summary, iqr_outliers


def _betacf(a, b, x):
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = 1 / d
    h = d
    for m in range(1, 300):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 / (1 + aa * d)
        c = 1 + aa / c
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 / (1 + aa * d)
        c = 1 + aa / c
        de = d * c
        h *= de
        if abs(de - 1) < 1e-15:
            break
    return h


def reference_p(t, nu):
    """Two-sided Student-t p-value by the regularised incomplete beta function."""
    x = nu / (nu + t * t)
    a, b = nu / 2, 0.5
    lbeta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    front = math.exp(math.log(x) * a + math.log(1 - x) * b - lbeta)
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1 - front * _betacf(b, a, 1 - x) / b


def test_parse_number_accepts_only_plain_numbers(spark):
    values = [" 7.5 ", "3e1", "15%", "1d", "-", "none", "n/a", "NaN", "", None, "\t-2.5E-1\n", ".5", "5.", "1.2.3", "+4"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_number("v")).collect()]
    assert got == [7.5, 30.0, None, None, None, None, None, None, None, None, -0.25, 0.5, 5.0, None, 4.0]


def test_parse_timestamp_layouts_and_calendar(spark):
    values = ["2024-03-05", "03/05/2024", "2024-03-05 14:22:01", "5 Mar 2024", "5 MAR 2024", " 2024-02-29 ",
              "2023-02-29", "2024-13-45", "0000-00-00", "2023", "soon", None, "2024-03-05 25:00:00", "5 Foo 2024"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got[:6] == [dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 14, 22, 1),
                       dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5), dt.datetime(2024, 2, 29)]
    assert got[6:] == [None] * 8


def test_trimming_cuts_white_space_without_matching_patterns(spark):
    df = spark.createDataFrame([("\t\x0b 2024-02-29 23:59:08\r\n\f",), ("\u00a0x ",), (" \n",), (None,)], "v string")
    found = df.select(strip_ws("v").alias("v"), parse_timestamp("v").alias("t"))
    assert [tuple(r) for r in found.collect()] == [
        ("2024-02-29 23:59:08", dt.datetime(2024, 2, 29, 23, 59, 8)), ("\u00a0x", None), ("", None), (None, None)]
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_yes_no_tokens(spark):
    df = spark.createDataFrame([(v,) for v in ["Yes", " no", "Y", "0", "TRUE", "false ", "maybe", None]], "v string")
    assert [r[0] for r in df.select(yes_no("v")).collect()] == [1.0, 0.0, 1.0, 0.0, 1.0, 0.0, None, None]


def test_small_summary_matches_pandas_conventions(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,), (float("nan"),)], "x double")
    row = numeric_summary(df, ["x"]).first()
    assert (row["n"], row["median"], row["std"], row["skewness"]) == (4, 3.0, 4.0311, 1.4693)
    q = iqr_outliers(df, ["x"]).first()
    assert q["q1"] == 1.75 and q["outliers"] == 0


def test_constant_column_has_zero_skewness_and_no_outliers(spark):
    df = spark.createDataFrame([(7.0,)] * 10, "x double")
    assert numeric_summary(df, ["x"]).first()["skewness"] == 0.0
    assert iqr_outliers(df, ["x"]).first()["outliers"] == 0
