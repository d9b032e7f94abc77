"""What-if and breakdown runs of the lapse report: thresholds, as-of dates, locations.

Each variant multiplies only the part of the plan that depends on the varied
parameter.  A threshold only changes the final rule, so the invoice-grain
decision is computed once and counted for all thresholds side by side.  An as-of date
changes which visit is valid, so each guest gets one row that says from which date on
which visit counts; packages meet that row once and are judged for every date
after the join.  Each multiplication is by a small fixed list and behind
the last shuffle, so the work grows linearly with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import local_timestamp, whole_days_between
from lapsewatch.operators import invoices as inv
from lapsewatch.operators import status as st
from lapsewatch.operators.keys import salted_join
from lapsewatch.plans.report import LapseReport

# Thresholds (days) of the what-if sweep.
SWEEP_THRESHOLDS = (30, 45, 60, 90, 120, 180, 365)


def month_starts(year: int, first_month: int = 1, last_month: int = 12) -> list[dt.datetime]:
    return [dt.datetime(year, m, 1) for m in range(first_month, last_month + 1)]


def threshold_sweep(report: LapseReport, thresholds: Sequence[int] = SWEEP_THRESHOLDS) -> DataFrame:
    """Inactivity-list size per (threshold, reason) for several thresholds.

    A package keeps its reason at every threshold that it reaches.  So packages are added up once per
    guest and reason, for all thresholds side by side, and a guest counts wherever it has a package.
    """
    reason = st.match_reason(F.col("effective_status"), F.col("balance_sessions"), F.col("inactive_days"), min(thresholds))
    flagged = report.decided.withColumn("match_reason", reason).where(F.col("match_reason").isNotNull())
    days = F.col("inactive_days")
    by_guest = flagged.groupBy("guest_code", "match_reason").agg(*(F.count_if(days >= t).alias(f"over_{t}") for t in thresholds))
    sizes = (F.struct(F.sum(f"over_{t}").alias("invoices"), F.count_if(F.col(f"over_{t}") > 0).alias("guests")).alias(str(t)) for t in thresholds)
    by_reason = by_guest.groupBy("match_reason").agg(*sizes)
    long = by_reason.unpivot(["match_reason"], [str(t) for t in thresholds], "threshold", "size")
    return long.select(F.col("threshold").cast("int"), "match_reason", "size.*").where("invoices > 0")


def visit_periods(visit_rows: DataFrame, dates: Column) -> DataFrame:
    """One row per guest with ``periods``: from which of the ascending ``dates`` on (by index) which visit counts.

    The first period starts before all dates and has the guest's first row, which counts while
    no visit has taken place.  A visit starts a period at the first date that is not before it, unless
    a later one, or one from an earlier row of the same time, starts there too; so a guest has no
    more periods than there are dates, and partial results combine before the shuffle.
    """
    visited, row = F.col("last_visit_date"), F.struct(F.col("last_visit_date").alias("visit_date"), "phone")
    starts = F.when(visited.isNotNull(), F.size(F.filter(dates, lambda d: d < visited))).otherwise(F.size(dates))
    by_start = visit_rows.where(F.col("guest_code").isNotNull()).groupBy("guest_code", starts.alias("start")).agg(
        F.max_by(row, F.struct(visited, -F.col("line_no"))).alias("latest"), F.min(F.struct("line_no", row.alias("row"))).alias("first")
    )
    never = F.size(dates)
    later = F.collect_list(F.when(F.col("start") < never, F.struct("start", F.col("latest").alias("visit"))))
    before = F.struct(F.lit(-1).alias("start"), F.min("first")["row"].alias("visit"))
    return by_start.groupBy("guest_code").agg(F.sort_array(F.concat(F.array(before), later)).alias("periods"))


def _packages_with_periods(report: LapseReport, dates: Column) -> DataFrame:
    """Every package with its totals and its guest's ``periods`` (see :func:`visit_periods`)."""
    invoices = inv.with_era(inv.kept_invoices(report.invoice_rows), report.params)
    grain = st.attach_totals(invoices, report.match_totals, report.key_mode)
    return salted_join(grain, visit_periods(report.visit_rows, dates), "guest_code", F.col("inv_key"), report.large_buyers)


def _valid_visit(at: Column) -> Column:
    """The visit that counts at the date with index ``at``."""
    return F.element_at(F.filter("periods", lambda p: p["start"] <= at), -1)["visit"]


def as_of_decisions(report: LapseReport, as_of: Sequence[dt.datetime]) -> DataFrame:
    """Invoice-grain decisions replayed as of each date (column ``as_of``)."""
    dates = F.array(*[local_timestamp(d) for d in sorted(as_of)])
    joined = _packages_with_periods(report, dates)
    replay = joined.withColumn("_dated", F.explode(F.transform(dates, lambda d, at: F.struct(d.alias("as_of"), _valid_visit(at).alias("visit")))))
    replay = replay.select("*", "_dated.as_of", "_dated.visit.*").drop("periods", "_dated")
    return st.decide(replay, report.params, today=F.col("as_of"))


def status_history(report: LapseReport, as_of: Sequence[dt.datetime]) -> DataFrame:
    """Packages on the inactivity list of each month start, and for how many months in a row.

    ``as_of`` are consecutive month starts.  ``months_listed`` counts those up to and including
    the row's own on which the package was listed without a gap; null invoice numbers of a guest are one package.
    Each package is judged for all dates within its own row, so the months are never shuffled or sorted.
    """
    dates, threshold = F.array(*[local_timestamp(d) for d in sorted(as_of)]), F.lit(report.params.threshold_days)
    status = st.effective_status(F.col("benefit_status"), F.col("status"))
    # Only the inactive days depend on the date; a package has the same reason whenever it is quiet.
    reason = st.match_reason(status, F.col("balance_sessions"), threshold, threshold)
    packages = _packages_with_periods(report, dates).withColumn("match_reason", reason).where(F.col("match_reason").isNotNull())
    idle = lambda d, at: whole_days_between(st.last_activity(_valid_visit(at)["visit_date"], F.col("package_start_date"), d), d).cast("int")
    judged = packages.select("guest_code", "invoice_no", "match_reason", F.transform(dates, idle).alias("_days"))
    quiet = lambda days: F.coalesce(days >= threshold, F.lit(False))
    gaps = F.filter(F.transform("_days", lambda days, at: F.when(~quiet(days), at)), lambda at: at.isNotNull())
    listed = judged.select("guest_code", "invoice_no", "match_reason", gaps.alias("_gaps"), F.posexplode("_days").alias("_at", "inactive_days"))
    last_gap = F.coalesce(F.array_max(F.filter("_gaps", lambda gap: gap < F.col("_at"))), F.lit(-1))
    return listed.where(quiet(F.col("inactive_days"))).select(
        F.to_date(F.get(dates, F.col("_at"))).alias("as_of"), "guest_code", "invoice_no", "match_reason", "inactive_days", (F.col("_at") - last_gap).alias("months_listed")
    )


def list_changes(previous: LapseReport, current: LapseReport) -> DataFrame:
    """Packages on the inactivity list of either run: ``new``, ``gone`` or ``kept``.

    Phone and reason are those of the current run, for packages that are gone those of the previous one.
    """
    def listed(report: LapseReport, side: str) -> DataFrame:
        values = F.struct("invoice_no", "phone", "match_reason", F.col("inactive_days").cast("int").alias("inactive_days"))
        return report.inactive_decided.select("guest_code", "inv_key", values.alias(side))

    both = listed(previous, "old").join(listed(current, "now"), ["guest_code", "inv_key"], "full")
    change = F.when(F.col("old").isNull(), "new").when(F.col("now").isNull(), "gone").otherwise("kept")
    shown = F.coalesce("now", "old")
    return both.select(
        "guest_code",
        shown["invoice_no"].alias("invoice_no"),
        change.alias("change"),
        shown["phone"].alias("phone"),
        shown["match_reason"].alias("match_reason"),
        F.col("old.inactive_days").alias("previous_inactive_days"),
        F.col("now.inactive_days").alias("inactive_days"),
    )


def as_of_snapshots(report: LapseReport, as_of: Sequence[dt.datetime]) -> DataFrame:
    """Inactivity-list size per (as-of date, reason)."""
    flagged = as_of_decisions(report, as_of).where(F.col("match_reason").isNotNull())
    return flagged.groupBy(F.to_date("as_of").alias("as_of"), "match_reason").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_distinct("guest_code").alias("guests")
    )


def inactive_days_histogram(report: LapseReport, width: int = 30) -> DataFrame:
    """Scoped invoices per bucket of ``width`` inactive days, with guests and flagged rows."""
    bucket = (F.floor(F.col("inactive_days") / F.lit(width)) * F.lit(width)).cast("int")
    return report.decided.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_distinct("guest_code").alias("guests"),
        F.count(F.col("match_reason")).alias("flagged"),
    )


def inactivity_by_location(report: LapseReport) -> DataFrame:
    """Inactivity-list counts per location of the guest's chosen visit row and reason."""
    return (
        report.inactive_decided.groupBy(F.col("visit_location_code").alias("location_code"), "match_reason")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.count_distinct("guest_code").alias("guests"),
            F.sum("balance_sessions").alias("balance"),
        )
    )


def idle_balance_by_category(report: LapseReport, reason: str) -> DataFrame:
    """Unused sessions on the inactivity list's benefit lines of one reason, per category."""
    lines = report.inactive_expanded.where(
        (F.col("match_reason") == F.lit(reason)) & F.col("benefit_line_no").isNotNull()
    )
    return lines.groupBy("individual_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("guest_code").alias("guests"),
        F.count_distinct(F.struct("guest_code", "invoice_no")).alias("invoices"),
        F.sum("balance_qty").alias("idle_sessions"),
    )


def contact_list(report: LapseReport) -> DataFrame:
    """One call-list row per quiet guest: phone, packages, longest inactivity, reasons."""
    return report.inactive_decided.groupBy("guest_code").agg(
        F.max("phone").alias("phone"),
        F.count(F.lit(1)).alias("packages"),
        F.max("inactive_days").alias("max_inactive_days"),
        F.array_join(F.array_sort(F.collect_set("match_reason")), ", ").alias("reasons"),
    )


def inactive_days_quantiles(report: LapseReport, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of inactive days per outcome.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy) and returns actual values of the group.
    """
    rows = report.decided.where(F.col("inactive_days").isNotNull())
    q = F.percentile_approx("inactive_days", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.coalesce(F.col("match_reason"), F.lit("none")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "outcome",
        "n",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_guests_per_location(visit_rows: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct guests per location, from one theta sketch each.

    A sketch keeps up to 2**``log_size`` hashes and is combined map-side; locations with fewer guests are exact.
    """
    coded = visit_rows.where(F.col("guest_code").isNotNull())
    sketches = coded.groupBy("location_code").agg(F.theta_sketch_agg("guest_code", log_size).alias("guests"))
    return sketches.select("location_code", F.theta_sketch_estimate("guests").cast("double").alias("approx_guests"))


def seen_elsewhere(by_location: LapseReport, best_visits: DataFrame) -> DataFrame:
    """Packages that a location calls quiet although their guest lately visited another one.

    ``by_location`` is a run scoped by ``location_code``; ``best_visits`` holds each guest's best visit anywhere.
    """
    params = by_location.params
    days = whole_days_between(F.col("seen_on"), local_timestamp(params.today))
    seen = best_visits.select(
        "guest_code", F.col("location_code").alias("seen_location"), F.col("last_visit_date").alias("seen_on")
    ).withColumn("days_since_seen", days)
    lately = seen.where(F.col("days_since_seen").between(0, params.threshold_days - 1))
    quiet = by_location.inactivity_invoices.select("location_code", "guest_code", "invoice_no", "match_reason", "inactive_days")
    spread = F.xxhash64("location_code", "invoice_no")
    return salted_join(quiet, lately, "guest_code", spread, by_location.large_buyers).select(*quiet.columns, "seen_location", "seen_on", "days_since_seen")
