"""Rollups over a produced list: guest summary, invoice-level list and era-by-status cross-tab."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.params import ACTIVE, CLOSED, GRAND_TOTAL, INACTIVE, ReportParams

INVOICE_LIST_COLUMNS = (
    "guest_code",
    "phone",
    "invoice_no",
    "package_name",
    "package_start_date",
    "last_visit_date",
    "inactive_days",
    "effective_status",
    "customer_activity",
    "summary",
    "package_year_bucket",
    "match_reason",
)


def guest_summary(invoice_rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per guest: any package exactly 'Active', any recent activity, category summary.

    Computed on the invoice grain (repeated benefit lines cannot change it), whose rows
    all carry the category ``summary`` of their guest.
    """
    per_guest = invoice_rows.groupBy(*scope, "guest_code", "summary").agg(
        F.bool_or(F.col("effective_status") == F.lit(ACTIVE)).alias("_any_active"),
        F.bool_or(F.col("customer_activity") == F.lit(ACTIVE)).alias("_any_recent"),
    )
    return per_guest.select(
        *scope,
        "guest_code",
        F.when(F.coalesce("_any_active", F.lit(False)), F.lit(ACTIVE)).otherwise(F.lit(CLOSED)).alias("package_status"),
        F.when(F.coalesce("_any_recent", F.lit(False)), F.lit(ACTIVE)).otherwise(F.lit(INACTIVE)).alias("customer_activity"),
        "summary",
    )


def invoice_level_list(invoice_rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """The list collapsed back to one row per (guest, invoice), without line detail.

    Equal to dropping the line columns of the expanded list and merging the now
    identical rows, because the invoice grain is unique per (guest, invoice);
    deriving it from the invoice grain skips a wide de-duplication shuffle.
    """
    return invoice_rows.select(*scope, *INVOICE_LIST_COLUMNS)


def dated_status_pivot(invoice_rows: DataFrame, params: ReportParams) -> DataFrame:
    """Count of invoices per (era, status as typed) with per-era, per-status and overall totals.

    ``invoice_rows`` has one row per invoice of the list; benefit lines are not needed to count them.
    One cube pass yields the pair counts and every total; its result (a few rows
    per status) is checkpointed so the cells, the totals and the grid read it
    instead of recomputing the list.  The zero cells come from the statuses
    that occur, paired (by equality with the occurring eras) with both era
    labels, so no cross product of data-sized tables is formed.
    """
    from lapsewatch.session import checkpoint_root

    era, status = F.col("package_year_bucket"), F.col("effective_status")
    cube = invoice_rows.cube(era.alias("dated_2025"), status.alias("package_status")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.grouping_id().alias("_gid")
    )
    checkpoint_root(invoice_rows.sparkSession)
    cube = cube.checkpoint(eager=True)
    totals = cube.where(F.col("_gid") != 0).select(
        F.when(F.col("_gid") >= 2, F.lit(GRAND_TOTAL)).otherwise(F.col("dated_2025")).alias("dated_2025"),
        F.when(F.col("_gid").isin(1, 3), F.lit(GRAND_TOTAL)).otherwise(F.col("package_status")).alias("package_status"),
        "invoice_count",
    )
    pairs = cube.where(F.col("_gid") == 0).select("dated_2025", "package_status", "invoice_count")
    eras = pairs.select("dated_2025").distinct()
    statuses = pairs.select("package_status").distinct()
    grid = statuses.select(
        F.explode(F.array(F.lit(params.era_new_label), F.lit(params.era_old_label))).alias("dated_2025"),
        "package_status",
    ).join(eras, "dated_2025", "left_semi")
    cells = grid.join(pairs, ["dated_2025", "package_status"], "left").select(
        "dated_2025", "package_status", F.coalesce("invoice_count", F.lit(0)).cast("long").alias("invoice_count")
    )
    return cells.unionByName(totals.withColumn("invoice_count", F.col("invoice_count").cast("long")))
