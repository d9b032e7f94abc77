"""Per-invoice decision: last activity, inactive days, effective status and inclusion reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import local_timestamp, unicode_trim, whole_days_between
from lapsewatch.operators.benefits import benefit_keys
from lapsewatch.params import (
    ACTIVE,
    CLOSED,
    INACTIVE,
    REASON_ACTIVE_UNUSED,
    REASON_REDEEMED,
    KeyMode,
    ReportParams,
)

STATUS_COLUMNS = (
    "guest_code",
    "invoice_no",
    "package_name",
    "package_start_date",
    "package_year_bucket",
    "phone",
    "last_visit_date",
    "inactive_days",
    "customer_activity",
    "balance_sessions",
    "effective_status",
    "match_reason",
    "line_no",
)


def effective_status(benefit_status: Column, invoice_status: Column) -> Column:
    """Benefit status, else invoice status; blank or 'inactive' (any case) becomes 'Closed'."""
    s = F.coalesce(benefit_status, invoice_status)
    t = unicode_trim(s)
    return F.when(s.isNull() | (t == F.lit("")) | (F.lower(t) == F.lit("inactive")), F.lit(CLOSED)).otherwise(s)


def match_reason(status: Column, balance: Column, inactive_days: Column, threshold: int | Column) -> Column:
    """Inclusion reason: redeemed-and-quiet wins over active-but-quiet; otherwise null."""
    s = F.lower(unicode_trim(status))
    thr = threshold if isinstance(threshold, Column) else F.lit(threshold)
    quiet = inactive_days >= thr
    return (
        F.when((s == F.lit("closed")) & (balance == F.lit(0.0)) & quiet, F.lit(REASON_REDEEMED))
        .when((s == F.lit("active")) & quiet, F.lit(REASON_ACTIVE_UNUSED))
    )


def last_activity(visit: Column, created: Column, today: Column) -> Column:
    """The visit, or the package's creation where there is none or it lies after ``today``, a data error."""
    return F.coalesce(F.when(~(visit > today), visit), created)


def attach_totals(scoped: DataFrame, totals: DataFrame, mode: KeyMode) -> DataFrame:
    """Left-join per-key benefit totals onto the scoped invoice grain (1:1 per key)."""
    keys = benefit_keys(mode)
    left = scoped
    if "name_key" in keys and "name_key" not in left.columns:
        from lapsewatch.functions import name_key

        left = left.withColumn("name_key", name_key("package_name"))
    return left.join(totals, keys, "left")


def decide(
    grain: DataFrame,
    params: ReportParams,
    threshold: int | Column | None = None,
    today: Column | None = None,
) -> DataFrame:
    """Apply the visit fallback, inactive-day count, status and inclusion rules.

    ``grain`` carries the chosen ``visit_date``, ``package_start_date``, ``status``,
    ``benefit_status`` and ``balance_sessions``.  A visit after today is a data
    error and is blanked; a missing visit falls back to the package creation date.
    ``threshold`` and ``today`` may be columns, for what-if runs over several values.
    """
    thr = params.threshold_days if threshold is None else threshold
    thr = thr if isinstance(thr, Column) else F.lit(thr)
    today = local_timestamp(params.today) if today is None else today
    last = last_activity(F.col("visit_date"), F.col("package_start_date"), today)
    days = whole_days_between(last, today)
    eff = effective_status(F.col("benefit_status"), F.col("status"))
    return (
        grain.withColumn("last_visit_date", last)
        .withColumn("inactive_days", days)
        .withColumn(
            "customer_activity",
            F.when(F.col("inactive_days") >= thr, F.lit(INACTIVE)).otherwise(F.lit(ACTIVE)),
        )
        .withColumn("effective_status", eff)
        .withColumn(
            "match_reason",
            match_reason(F.col("effective_status"), F.col("balance_sessions"), F.col("inactive_days"), thr),
        )
    )


def status_columns(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    return df.select(*scope, *STATUS_COLUMNS)
