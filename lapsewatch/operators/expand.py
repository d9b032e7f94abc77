"""Expansion of invoice rows into benefit lines, with categories and guest summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.benefits import benefit_keys, with_match_keys
from lapsewatch.operators.categories import attach_category
from lapsewatch.operators.keys import NULL_INVOICE_KEY, LargeKeys, salted_join
from lapsewatch.params import DEFAULT_CATEGORY, KeyMode

LIST_COLUMNS = (
    "guest_code",
    "phone",
    "invoice_no",
    "package_name",
    "package_start_date",
    "last_visit_date",
    "inactive_days",
    "effective_status",
    "customer_activity",
    "benefit_line_no",
    "benefit_name",
    "balance_qty",
    "individual_category",
    "summary",
    "package_year_bucket",
    "match_reason",
)


def has_lines(mode: KeyMode) -> Column:
    """Whether benefit lines match an invoice row that carries its ``benefit_lines`` and ``inv_key``."""
    found = F.coalesce(F.col("benefit_lines"), F.lit(0)) > 0
    # Without the guest a null number says nothing; it would pair all guests with all lines.
    return found if mode is KeyMode.GUEST_INVOICE else found & (F.col("inv_key") != NULL_INVOICE_KEY)


def expand_to_lines(
    invoice_rows: DataFrame,
    lines: DataFrame,
    mode: KeyMode,
    dim: DataFrame,
    large: LargeKeys | None = None,
) -> DataFrame:
    """One row per (invoice row, matching benefit line); lineless invoices appear once.

    ``invoice_rows`` must carry ``benefit_lines`` (the per-key line count from the
    totals).  Matching rows come from an inner join, which adaptive execution may
    split on either side when one key holds a large share of the lines; invoices
    without lines are added back by a union instead of an outer join, so no
    preserved side has to be kept whole.
    """
    keys = benefit_keys(mode)
    detail = with_match_keys(lines).select(
        *keys,
        F.col("line_no").alias("benefit_line_no"),
        "benefit_name",
        "balance_qty",
    )
    left = invoice_rows
    if mode is not KeyMode.GUEST_INVOICE:
        detail = detail.where(F.col("inv_key") != NULL_INVOICE_KEY)
    matched = salted_join(detail, left, keys, F.col("benefit_line_no"), large)
    lineless = left.where(~has_lines(mode)).select(
        *left.columns,
        F.lit(None).cast("long").alias("benefit_line_no"),
        F.lit(None).cast("string").alias("benefit_name"),
        F.lit(None).cast("double").alias("balance_qty"),
    )
    expanded = matched.unionByName(lineless)
    return attach_category(expanded, dim)


def with_summary(
    invoice_rows: DataFrame, mode: KeyMode, scope: Sequence[str] = (), large: LargeKeys | None = None
) -> DataFrame:
    """Add the categories of all lines of the guest: sorted by code point and joined with ', ', and their count.

    ``inactive_summary`` is that of the guest's packages on the inactivity list, null if there are none.
    ``invoice_rows`` carry the ``line_categories`` of their own lines, so no benefit line is
    read for this.  Rows that lie by guest already, as after the join with the visits, stay where they are;
    only if there are ``large`` guests the sets are grouped apart and joined in pieces.
    """
    keys = [*scope, "guest_code"]
    own = F.when(has_lines(mode), F.col("line_categories")).otherwise(F.array(F.lit(DEFAULT_CATEGORY)))
    rows = invoice_rows.withColumn("line_categories", own)
    sets = {
        "_cats": F.collect_set("line_categories"),
        "_listed": F.collect_set(F.when(F.col("match_reason").isNotNull(), F.col("line_categories"))),
    }
    if large is None or not large.pieces:
        guest = Window.partitionBy(*keys)
        rows = rows.withColumns({name: found.over(guest) for name, found in sets.items()})
    else:
        by_guest = rows.groupBy(*keys).agg(*(found.alias(name) for name, found in sets.items()))
        rows = salted_join(rows, by_guest, keys, F.col("inv_key"), large)
    merged = {name: F.array_sort(F.array_distinct(F.flatten(name))) for name in sets}
    return rows.withColumns(
        {
            "categories": F.size(merged["_cats"]).cast("long"),
            "summary": F.array_join(merged["_cats"], ", "),
            "inactive_summary": F.when(F.size("_listed") > 0, F.array_join(merged["_listed"], ", ")),
        }
    ).drop("line_categories", *sets)


def list_columns(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return df.select(*scope, *LIST_COLUMNS)
