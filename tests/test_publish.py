"""Published runs appear as a whole, and failures leave earlier ones as they were."""

import datetime as dt
import os

import pytest
from lapsewatch.plans.export import write_tables

FIRST, SECOND = dt.date(2026, 6, 1), dt.date(2026, 7, 1)


def tables(spark, rows, failing=None):
    return {name: spark.range(rows).selectExpr("raise_error('no luck') as id" if name == failing else "id") for name in "abcd"}


def test_plain_tables_are_replaced_together(spark, scratch):
    write_tables(spark, tables(spark, 3), scratch)
    with pytest.raises(Exception, match="no luck"):
        write_tables(spark, tables(spark, 9, failing="c"), scratch)
    assert sorted(os.listdir(scratch)) == list("abcd")
    assert [spark.read.parquet(f"{scratch}/{name}").count() for name in "abcd"] == [3] * 4
