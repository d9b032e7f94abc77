"""Visit report: cleaned rows, the best row per guest and visit-side counters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, local_timestamp, with_parsed_date
from lapsewatch.operators.keys import first_per_key


def clean_visit_rows(visits: DataFrame) -> DataFrame:
    """Clean codes and parse dates of every visit row; null codes are kept (counted later)."""
    cols = [
        F.col("line_no"),
        clean_code("guest_code").alias("guest_code"),
        F.col("last_visit_date"),
    ]
    cols.append(F.col("phone") if "phone" in visits.columns else F.lit(None).cast("string").alias("phone"))
    for extra in ("location_code", "exported_at"):
        if extra in visits.columns:
            cols.append(F.col(extra))
    return with_parsed_date(visits.select(*cols), "last_visit_date")


def best_visit_per_guest(
    visit_rows: DataFrame, today: dt.datetime | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """One row per guest (within each scope value): the latest visit not after today.

    A guest whose rows are all undated or dated after today keeps one of those
    rows.  Ties go to the smallest ``line_no``.
    """
    d = F.col("last_visit_date")
    valid = d.isNotNull() & (d <= (today if isinstance(today, Column) else local_timestamp(today)))
    rows = visit_rows.where(F.col("guest_code").isNotNull())
    order = [valid.desc(), F.when(valid, d).desc_nulls_last(), F.col("line_no").asc()]
    return first_per_key(rows, [*scope, "guest_code"], order)


def visits_by_guest(visit_rows: DataFrame, today: dt.datetime, scope: Sequence[str] = ()) -> DataFrame:
    """Best visit (as in :func:`best_visit_per_guest`) and number of rows for each guest, rows without a guest included.

    For runs that also count: both the report and its counters read this table instead of the export.
    """
    d = F.col("last_visit_date")
    valid = d.isNotNull() & (d <= local_timestamp(today))
    rank = F.struct(valid, F.when(valid, d), -F.col("line_no"))
    others = [c for c in visit_rows.columns if c not in (*scope, "guest_code")]
    return visit_rows.groupBy(*scope, "guest_code").agg(F.max_by(F.struct(*others), rank).alias("best"), F.count(F.lit(1)).alias("rows"))


def visit_counts(by_guest: DataFrame) -> DataFrame:
    """The counters of :func:`visit_quality_counts`, from the rows of :func:`visits_by_guest` without a scope."""
    code, rows = F.col("guest_code"), F.col("rows")
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    return by_guest.agg(
        total(rows).alias("visit_raw_rows"),
        total(F.when(code.isNull(), rows)).alias("visit_blank_guest_code_rows"),
        F.count(code).alias("visit_unique_guests"),
        total(F.when(code.isNotNull(), rows - 1)).alias("visit_duplicates_dropped"),
    )


_EPOCH = dt.datetime(1970, 1, 1)


def visit_choice(today: dt.datetime | Column) -> Column:
    """Sortable struct whose minimum over a guest's rows is the best visit row.

    Rows dated on or before today come first, the latest of them first; undated
    or future rows follow; ties go to the smallest ``line_no``.  Being an
    ordinary ``min``, the choice combines across partitions, micro-batches and
    incremental loads in any order.
    """
    d = F.col("last_visit_date")
    valid = d.isNotNull() & (d <= (today if isinstance(today, Column) else local_timestamp(today)))
    recency = -F.timestamp_diff("MICROSECOND", local_timestamp(_EPOCH), d)
    return F.struct(
        F.when(valid, F.lit(0)).otherwise(F.lit(1)).alias("_invalid"),
        F.when(valid, recency).otherwise(F.lit(0)).cast("long").alias("_recency"),
        F.col("line_no").alias("line_no"),
        d.alias("last_visit_date"),
        F.col("phone").alias("phone"),
        F.col("location_code").alias("location_code"),
    )


def visit_duplicate_guests(visit_rows: DataFrame, today: dt.datetime) -> DataFrame:
    """Guests with two or more visit rows and what those rows disagree on."""
    d = F.col("last_visit_date")
    return (
        visit_rows.where(F.col("guest_code").isNotNull())
        .groupBy("guest_code")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(d).alias("distinct_dates"),
            F.count_if(d > local_timestamp(today)).alias("future_rows"),
            F.count_distinct("location_code").alias("locations"),
        )
        .where(F.col("rows") >= 2)
    )


def visit_quality_counts(visit_rows: DataFrame) -> DataFrame:
    """Row, blank-code, distinct-guest and dropped-duplicate counters of the visit report."""
    code = F.col("guest_code")
    return visit_rows.agg(
        F.count(F.lit(1)).alias("visit_raw_rows"),
        F.count_if(code.isNull()).alias("visit_blank_guest_code_rows"),
        F.count_distinct(code).alias("visit_unique_guests"),
        F.count(code).alias("_coded"),
    ).select(
        "visit_raw_rows",
        "visit_blank_guest_code_rows",
        "visit_unique_guests",
        (F.col("_coded") - F.col("visit_unique_guests")).alias("visit_duplicates_dropped"),
    )
