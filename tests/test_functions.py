"""Cell-level cleaning functions on literal tables, odd cells included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, coerce_number, name_key, parse_mixed_date, unicode_trim, whole_days_between


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("raw"))).collect()]


def test_unicode_trim_strips_tabs_newlines_and_no_break_spaces(spark):
    values = ["  a ", "\ta\n", " a　", "\x1ca\x1f", "a b", "", None]
    assert _apply(spark, unicode_trim, values) == ["a", "a", "a", "a", "a b", "", None]


def test_clean_code_blank_and_na_words_become_null_case_kept(spark):
    values = ["  L001-1 ", "\tL001-1\n", " L001-1", "l001-1", "", "   ", "nan", "NaN", "None", "NULL", "N/A", "na", None]
    assert _apply(spark, clean_code, values) == [
        "L001-1", "L001-1", "L001-1", "l001-1", None, None, None, None, None, None, None, None, None
    ]


def test_name_key_ignores_case_space_punctuation(spark):
    values = ["Pkg + Facial", "PKG  FACIAL.", None, "nan", "été", "日本語", ""]
    assert _apply(spark, name_key, values) == ["pkgfacial", "pkgfacial", "nan", "nan", "t", "", ""]


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" 2 ", 2.0), ("3.0", 3.0), ("1e0", 1.0), ("-1", -1.0), ("+.5", 0.5), ("7.", 7.0), ("1E2", 100.0),
        ("1,000", None), ("45000d", None), ("0x1p3", None), ("nan", None), ("NaN", None), ("inf", None),
        ("Infinity", None), ("-", None), ("two", None), ("N/A", None), ("", None), (None, None), ("1e999", None),
    ],
)
def test_coerce_number(spark, raw, expected):
    assert _apply(spark, coerce_number, [raw]) == [expected]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("13-04-2026", dt.datetime(2026, 4, 13)),
        ("13.04.2026", dt.datetime(2026, 4, 13)),
        ("12/07/2026 10:30", dt.datetime(2026, 7, 12, 10, 30)),
        ("12-07-2026 10:30:15", dt.datetime(2026, 7, 12, 10, 30, 15)),
        ("05-08-2024", dt.datetime(2024, 8, 5)),
        ("5/8/2024", dt.datetime(2024, 8, 5)),
        ("04-13-2026", dt.datetime(2026, 4, 13)),
        ("12-Jul-2026", dt.datetime(2026, 7, 12)),
        ("1-aug-2025", dt.datetime(2025, 8, 1)),
        ("2026-07-12", dt.datetime(2026, 7, 12)),
        ("2026-07-12 19:44:00", dt.datetime(2026, 7, 12, 19, 44)),
        ("2026-07-12T19:44:00", dt.datetime(2026, 7, 12, 19, 44)),
        ("  13-04-2026\t", dt.datetime(2026, 4, 13)),
        ("45000", dt.datetime(2023, 3, 15)),
        ("44814.318449074074", dt.datetime(2022, 9, 10, 7, 38, 34)),
        ("46142.46597222222", dt.datetime(2026, 4, 30, 11, 11)),
        ("20000", dt.datetime(1954, 10, 3)),
        ("60000", dt.datetime(2064, 4, 8)),
        ("99999", None), ("0", None), ("1234.5", None), ("19999.9", None),
        ("31-02-2025", None), ("00-00-0000", None), ("13-13-2026", None),
        ("13-04/2026", None), ("TBD", None), ("#VALUE!", None), ("nan", None), ("", None), (None, None),
        ("20260712", None), ("2026", None), ("10:30", None), ("1-2-26", None), ("12-Foo-2026", None),
    ],
)
def test_parse_mixed_date(spark, raw, expected):
    assert _apply(spark, parse_mixed_date, [raw]) == [expected]


def test_whole_days_between_floors_signed(spark):
    today = dt.datetime(2026, 7, 10)
    rows = [
        (dt.datetime(2026, 5, 11, 12, 0), 59),
        (dt.datetime(2026, 7, 10, 0, 0), 0),
        (dt.datetime(2026, 7, 10, 10, 0), -1),
        (dt.datetime(2026, 7, 11, 12, 0), -2),
        (dt.datetime(2026, 7, 9, 23, 59), 0),
        (None, None),
    ]
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "i int, d timestamp_ntz")
    got = [r[0] for r in df.orderBy("i").select(whole_days_between(F.col("d"), F.lit(today))).collect()]
    assert got == [r[1] for r in rows]
