"""Report jobs: each takes a Spark session and the folder holding the exports.

Every job reads the exports it needs from ``data_dir`` (parquet files named after
the export: ``guest_visits``, ``package_invoices``, ``benefit_lines``,
``service_categories``, ``package_register``) and returns a DataFrame.  Jobs with an
``out_dir`` write their table there (by default to a fresh folder under the session's
checkpoint folder) and return it as written.
Parameters default to :data:`REPORT_PARAMS`; pass others to re-run a report for
another date or threshold.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, coerce_number, local_timestamp, name_key, with_parsed_date
from lapsewatch.operators import benefits as ben
from lapsewatch.operators import categories as cat
from lapsewatch.operators import invoices as inv
from lapsewatch.operators import quality as qa
from lapsewatch.operators import visits as vis
from lapsewatch.params import KeyMode, ReportParams
from lapsewatch.plans.export import report_integrity, report_metrics, run_counters, written_table
from lapsewatch.plans.report import LapseReport
from lapsewatch.session import new_work_dir
from lapsewatch.sources.exports import null_na_words, read_export

log = logging.getLogger(__name__)

# The as-of date of the bundled exports and the default inactivity threshold.
REPORT_PARAMS = ReportParams(today=dt.datetime(2026, 7, 10), threshold_days=60)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_export(spark, data_dir, table)


def load_report(
    spark: SparkSession,
    data_dir: str,
    params: ReportParams = REPORT_PARAMS,
    key_mode: KeyMode | None = None,
    scope: tuple[str, ...] = (),
    persist: bool = False,
    checkpoint: bool = False,
) -> LapseReport:
    """A report run over the exports stored in ``data_dir``, as stored.

    ``checkpoint`` computes the invoice-grain decision once into the checkpoint
    folder, for jobs that read it many times.
    """
    benefits = _read(spark, data_dir, "benefit_lines")
    if key_mode is KeyMode.INVOICE_PACKAGE:
        benefits = benefits.drop("guest_code")
    elif key_mode is KeyMode.INVOICE:
        benefits = benefits.drop("guest_code", "package_name")
    return LapseReport(
        visits=_read(spark, data_dir, "guest_visits"),
        invoices=_read(spark, data_dir, "package_invoices"),
        benefits=benefits,
        categories=_read(spark, data_dir, "service_categories"),
        params=params,
        key_mode=key_mode,
        scope=scope,
        persist=persist,
        checkpoint=checkpoint,
    )


def _written(spark: SparkSession, name: str, df: DataFrame, out_dir: str | None) -> DataFrame:
    return written_table(spark, name, df, out_dir or new_work_dir(spark, "report"))


# ---- cell cleaning ------------------------------------------------------------
def normalize_guest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned guest code of every visit row, beside the raw cell."""
    v = _read(spark, data_dir, "guest_visits")
    return v.select("line_no", F.col("guest_code").alias("guest_code_raw"), clean_code("guest_code").alias("guest_code"))


def normalize_package_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison key of every invoice's package name."""
    i = _read(spark, data_dir, "package_invoices")
    return i.select("line_no", "package_name", name_key("package_name").alias("name_key"))


def parse_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed last-visit timestamp of every visit row, beside the raw cell."""
    v = _read(spark, data_dir, "guest_visits")
    raw = v.select("line_no", F.col("last_visit_date").alias("last_visit_date_raw"))
    return with_parsed_date(raw, "last_visit_date_raw", "last_visit_date")


def parse_package_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed package creation timestamp of every invoicing row, beside the raw cell."""
    i = _read(spark, data_dir, "package_invoices")
    raw = i.select("line_no", F.col("package_start_date").alias("package_start_date_raw"))
    return with_parsed_date(raw, "package_start_date_raw", "package_start_date")


def coerce_balance_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric balance of every benefit line (null when unreadable), beside the raw cell."""
    b = _read(spark, data_dir, "benefit_lines")
    return b.select("line_no", F.col("balance_qty").alias("balance_raw"), coerce_number("balance_qty").alias("balance_qty"))


def era_bucket(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Era label of every invoicing row's package creation date."""
    i = _read(spark, data_dir, "package_invoices")
    parsed = with_parsed_date(i.select("line_no", "package_start_date"), "package_start_date")
    return parsed.withColumn(
        "era", inv.era_label(F.col("package_start_date"), params)
    )


# ---- cleaned inputs -------------------------------------------------------------
def clean_visits(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """One best visit row per cleaned guest code."""
    r = load_report(spark, data_dir, params)
    return r.best_visits.select("guest_code", "last_visit_date", "phone", "location_code", "line_no")


def clean_invoices(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """One scoped invoice row per (guest, invoice number)."""
    return load_report(spark, data_dir, params).clean_invoices


def clean_benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benefit line with a guest code, cleaned."""
    return ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines"))


def load_service_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-to-category dimension keyed by normalized service name."""
    return cat.service_category_dim(_read(spark, data_dir, "service_categories"))


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment category of each distinct benefit name."""
    dim = cat.service_category_dim(_read(spark, data_dir, "service_categories"))
    return cat.category_lookup(_read(spark, data_dir, "benefit_lines"), dim)


def first_invoice_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organisation-wide first invoicing row per (guest, invoice), before scoping."""
    rows = inv.clean_invoice_rows(_read(spark, data_dir, "package_invoices"))
    return inv.first_invoice_per_key(rows)


# ---- benefit totals -------------------------------------------------------------
def benefit_totals_guest_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit totals per (guest, invoice)."""
    lines = ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines"))
    return ben.benefit_totals(lines.where(F.col("invoice_no").isNotNull()), ["guest_code", "invoice_no"])


def benefit_totals_invoice_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit totals per (invoice, package-name key), ignoring the guest column."""
    lines = ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines"), use_guest=False)
    return ben.benefit_totals(lines.where(F.col("invoice_no").isNotNull()), ["invoice_no", "name_key"])


def benefit_totals_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit totals per invoice number alone."""
    lines = ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines"), use_guest=False)
    return ben.benefit_totals(lines.where(F.col("invoice_no").isNotNull()), ["invoice_no"])


# ---- invoice-grain decisions ------------------------------------------------------
def invoice_status(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Per scoped invoice: last activity, inactive days, effective status, reason."""
    return load_report(spark, data_dir, params).invoice_status


def inactivity_list_invoices(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Invoice-grain inactivity list (guest and invoice matching)."""
    return load_report(spark, data_dir, params).inactivity_invoices


def inactivity_list_invoice_package(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Invoice-grain inactivity list matching benefits by invoice and package name."""
    return load_report(spark, data_dir, params, KeyMode.INVOICE_PACKAGE).inactivity_invoices


def inactivity_list_invoice_only(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Invoice-grain inactivity list matching benefits by invoice number alone."""
    return load_report(spark, data_dir, params, KeyMode.INVOICE).inactivity_invoices


def inactive_days(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Whole days since the last usable activity of each scoped invoice."""
    r = load_report(spark, data_dir, params)
    visit = F.col("visit_date")
    return r.decided.select(
        "guest_code",
        "invoice_no",
        F.when(~(visit > local_timestamp(params.today)), visit).alias("visit_date"),
        F.col("last_visit_date").alias("last_activity"),
        "inactive_days",
    )


# ---- lists and rollups ------------------------------------------------------------
def build_full_list(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Every scoped invoice expanded into its benefit lines, with categories and summary."""
    return _written(spark, "full_list", load_report(spark, data_dir, params, checkpoint=True).full_list, out_dir)


def inactivity_list(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """The actionable inactivity list at benefit-line grain."""
    return _written(spark, "inactivity_list", load_report(spark, data_dir, params, checkpoint=True).inactivity_list, out_dir)


def guest_category_summary(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Per guest of the full list: number of distinct categories and their sorted list."""
    return load_report(spark, data_dir, params, checkpoint=True).full_category_summary


def guest_summary_full(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """One row per guest of the full list."""
    return _written(spark, "guest_summary_full", load_report(spark, data_dir, params, checkpoint=True).guest_summary_full, out_dir)


def guest_summary_inactive(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """One row per guest of the inactivity list."""
    return _written(spark, "guest_summary_inactive", load_report(spark, data_dir, params, checkpoint=True).guest_summary_inactive, out_dir)


def full_benefit_list(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """The full list collapsed to one row per (guest, invoice)."""
    return _written(spark, "full_benefit_list", load_report(spark, data_dir, params, checkpoint=True).full_benefit_list, out_dir)


def full_benefit_list_inactive(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """The inactivity list collapsed to one row per (guest, invoice)."""
    return _written(spark, "full_benefit_list_inactive", load_report(spark, data_dir, params, checkpoint=True).full_benefit_list_inactive, out_dir)


def dated_status_pivot_full(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Era-by-status cross-tab of the full benefit list, with grand totals."""
    return _written(spark, "dated_status_pivot_full", load_report(spark, data_dir, params, checkpoint=True).dated_status_pivot_full, out_dir)


def dated_status_pivot_inactive(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Era-by-status cross-tab of the inactive benefit list, with grand totals."""
    return _written(spark, "dated_status_pivot_inactive", load_report(spark, data_dir, params, checkpoint=True).dated_status_pivot_inactive, out_dir)


# ---- quality counters and notes ------------------------------------------------------
def visit_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, blank-code, guest and duplicate counters of the visit report."""
    return vis.visit_quality_counts(vis.clean_visit_rows(_read(spark, data_dir, "guest_visits")))


def invoice_quality_counts(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Counters of the invoicing report's cleaning stages."""
    return run_counters(load_report(spark, data_dir, params))[1]


def benefit_match_counts(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Counters of benefit matching, visit gaps and the inclusion split."""
    return run_counters(load_report(spark, data_dir, params))[2]


def metric_value_table(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS, out_dir: str | None = None
) -> DataFrame:
    """Every counter of a run as (Metric, Value) text rows."""
    metrics = report_metrics(load_report(spark, data_dir, params, checkpoint=True))
    return _written(spark, "metric_value_table", metrics, out_dir)


def guest_count_integrity(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Distinct guests of the inactivity list never exceed those of the visit report; an error is logged if they do."""
    return report_integrity(load_report(spark, data_dir, params))


def rule_split_counts(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Inactivity-list invoices, guests and balance per inclusion reason."""
    return qa.rule_split_counts(load_report(spark, data_dir, params).inactive_decided)


def missing_visit_sample(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """First 15 scoped guests without a usable visit date, and how many more there are."""
    return qa.missing_visit_sample(load_report(spark, data_dir, params).decided)


def quality_notes(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Warnings and errors derived from a run's counters, one row per triggered condition."""
    from lapsewatch.operators.notes import quality_notes as notes

    r = load_report(spark, data_dir, params, checkpoint=True)
    visits, invoices, benefits = run_counters(r)
    sample = qa.missing_visit_sample(r.decided)
    integrity = qa.guest_count_integrity(r.inactive_decided, visits)
    return notes(visits, invoices, benefits, integrity, sample, r.key_mode)


# ---- diagnostics ---------------------------------------------------------------------
def exact_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of invoicing rows repeated exactly, with their first line and size."""
    return inv.exact_repeat_groups(_read(spark, data_dir, "package_invoices"))


def colliding_invoice_numbers(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Invoice numbers held by two or more scoped guests."""
    return inv.colliding_invoice_numbers(load_report(spark, data_dir, params).clean_invoices)


def ambiguous_invoice_rows(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoice rows whose number collides across guests."""
    r = load_report(spark, data_dir, params)
    colliding = inv.colliding_invoice_numbers(r.clean_invoices).select("invoice_no")
    return r.clean_invoices.join(colliding, "invoice_no", "left_semi").select(
        "guest_code", "invoice_no", "package_name", "line_no"
    )


def out_of_scope_invoices(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Invoice guests absent from the visit report, with their invoice rows."""
    r = load_report(spark, data_dir, params)
    deduped = inv.drop_exact_repeats(r.raw_invoices).withColumn("guest_code", clean_code("guest_code"))
    return inv.out_of_scope_guests(deduped, r.best_visits, r.large_buyers)


def future_visit_rows(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoices whose guest's chosen visit lies after today."""
    d = load_report(spark, data_dir, params).decided
    return d.where(F.col("visit_date") > local_timestamp(params.today)).select(
        "guest_code", "invoice_no", F.col("visit_date").alias("reported_visit")
    )


def visit_fallback_rows(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoices whose activity date fell back to the package creation date."""
    d = load_report(spark, data_dir, params).decided
    visit = F.col("visit_date")
    future = visit > local_timestamp(params.today)
    return d.where(visit.isNull() | future).select(
        "guest_code",
        "invoice_no",
        "package_start_date",
        F.when(future, F.lit("future")).otherwise(F.lit("missing")).alias("reason"),
    )


def unmatched_invoices(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoices without a usable benefit balance, and why."""
    d = load_report(spark, data_dir, params).decided
    no_lines = F.col("invoice_no").isNull() | (F.coalesce(F.col("benefit_lines"), F.lit(0)) == 0)
    return d.where(F.col("balance_sessions").isNull()).select(
        "guest_code",
        "invoice_no",
        F.when(no_lines, F.lit("no_lines")).otherwise(F.lit("unreadable_balance")).alias("cause"),
    )


def blank_name_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose package-name key collapses to 'nan' or '' in either export."""
    def count(table: str, source: str) -> DataFrame:
        rows = _read(spark, data_dir, table).select(name_key("package_name").alias("name_key"))
        return (
            rows.where(F.col("name_key").isin("nan", ""))
            .groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(source).alias("source"), "name_key", "rows")
        )

    return count("package_invoices", "invoices").unionByName(count("benefit_lines", "benefits"))


def mixed_null_balance_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(guest, invoice) keys mixing readable and unreadable balances."""
    return ben.mixed_null_balance_keys(ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines")))


def largest_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top twenty guests by benefit lines, with their share of all lines."""
    return ben.largest_guests(ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines")), 20)


def category_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services listed more than once in the category table, with the winning category."""
    cats = _read(spark, data_dir, "service_categories")
    return cat.category_duplicates(cats, cat.service_category_dim(cats))


def visit_duplicate_guests(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Guests listed more than once in the visit report, with what the rows disagree on."""
    rows = vis.clean_visit_rows(_read(spark, data_dir, "guest_visits"))
    return vis.visit_duplicate_guests(rows, params.today)


def status_disagreement(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoices whose benefit status contradicts the invoicing status."""
    from lapsewatch.functions import is_blank, unicode_trim

    d = load_report(spark, data_dir, params).decided
    b, i = F.col("benefit_status"), F.col("status")
    differs = F.lower(unicode_trim(b)) != F.lower(unicode_trim(i))
    return d.where(~is_blank(b) & ~is_blank(i) & differs).select(
        "guest_code", "invoice_no", b.alias("benefit_status"), i.alias("invoice_status")
    )


def package_name_mismatches(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoices whose benefit lines name another package."""
    r = load_report(spark, data_dir, params)
    invoices = r.clean_invoices.where(F.col("invoice_no").isNotNull()).select(
        "guest_code", "invoice_no", name_key("package_name").alias("invoice_key")
    )
    lines = r.benefit_lines.where(F.col("invoice_no").isNotNull()).select("guest_code", "invoice_no", "name_key")
    return (
        invoices.join(lines, ["guest_code", "invoice_no"], "inner")
        .groupBy("guest_code", "invoice_no", "invoice_key")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("name_key") != F.col("invoice_key")).alias("differing_lines"),
        )
        .where(F.col("differing_lines") > 0)
    )


def orphan_benefit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefit lines whose (guest, invoice) appears nowhere in the invoicing report."""
    lines = ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines")).where(F.col("invoice_no").isNotNull())
    invoices = inv.clean_invoice_rows(_read(spark, data_dir, "package_invoices")).select("guest_code", "invoice_no")
    return lines.join(invoices, ["guest_code", "invoice_no"], "left_anti").select("line_no", "guest_code", "invoice_no")


# ---- reconciliation with the package register --------------------------------------------
def reconcile_control_list(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Package keys on exactly one side of the full list and the package register.

    The full list's (guest, invoice) keys are those of its invoice grain, so the
    set is taken there, before the benefit-line expansion.  How many keys each side
    lacks is logged.
    """
    r = load_report(spark, data_dir, params)
    differing = qa.reconcile_keys(r.decided, _read(spark, data_dir, "package_register"))
    written = _written(spark, "differing_keys", differing, None)
    counts = {row.side: row["count"] for row in written.groupBy("side").count().collect()}
    log.warning("keys only in the report: %d, only in the register: %d", counts.get("report_only", 0), counts.get("register_only", 0))
    return written


def control_list_subset(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Key-set sizes and differences between the report's lists and the package register."""
    r = load_report(spark, data_dir, params, checkpoint=True)
    return qa.control_list_subset(r.decided, r.inactive_decided, _read(spark, data_dir, "package_register"))


# ---- what-if and breakdown runs --------------------------------------------------------
def threshold_sweep(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Inactivity-list sizes for thresholds of 30 to 365 days."""
    from lapsewatch.plans import whatif

    return whatif.threshold_sweep(load_report(spark, data_dir, params))


def as_of_snapshots(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Inactivity-list sizes as of each month start from January to July 2026."""
    from lapsewatch.plans import whatif

    return whatif.as_of_snapshots(load_report(spark, data_dir, params), whatif.month_starts(2026, 1, 7))


def guest_status_history(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Packages on the list of each month start since 2023, and how long they had been on it."""
    from lapsewatch.plans import whatif

    months = [m for year in (2023, 2024, 2025) for m in whatif.month_starts(year)] + whatif.month_starts(2026, 1, 7)
    return whatif.status_history(load_report(spark, data_dir, params), months)


def _month_start(params: ReportParams) -> ReportParams:
    """The run that came before: at the start of the month."""
    return params.with_today(params.today.replace(day=1))


def list_changes_since_last_run(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Packages that are new on the inactivity list, gone from it or kept, since the run at the start of the month."""
    from lapsewatch.plans import whatif

    earlier = _month_start(params)
    visits, invoices, benefits = (_read(spark, data_dir, t) for t in ("guest_visits", "package_invoices", "benefit_lines"))
    known = visits.where(F.col("exported_at") < local_timestamp(earlier.today))
    previous = LapseReport(known, invoices, benefits, None, earlier)
    return whatif.list_changes(previous, LapseReport(visits, invoices, benefits, None, params))


def report_all_locations(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Invoice-grain inactivity list of every location at once, each scoped by its own visits."""
    return load_report(spark, data_dir, params, scope=("location_code",)).inactivity_invoices


def quiet_here_seen_elsewhere(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Packages that a location's report calls quiet although their guest lately visited another location."""
    from lapsewatch.plans import whatif

    by_location = load_report(spark, data_dir, params, scope=("location_code",))
    return whatif.seen_elsewhere(by_location, vis.best_visit_per_guest(by_location.visit_rows, params.today))


def inactivity_by_location(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Inactivity-list counts per location of the chosen visit row and per reason."""
    from lapsewatch.plans import whatif

    return whatif.inactivity_by_location(load_report(spark, data_dir, params))


def inactive_days_histogram(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Scoped invoices per 30-day bucket of inactive days."""
    from lapsewatch.plans import whatif

    return whatif.inactive_days_histogram(load_report(spark, data_dir, params))


def idle_balance_by_category(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Unused sessions of quiet guests with active packages, per treatment category."""
    from lapsewatch.params import REASON_ACTIVE_UNUSED
    from lapsewatch.plans import whatif

    return whatif.idle_balance_by_category(load_report(spark, data_dir, params, checkpoint=True), REASON_ACTIVE_UNUSED)


def contact_list(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """One call-list row per quiet guest."""
    from lapsewatch.plans import whatif

    return whatif.contact_list(load_report(spark, data_dir, params))


def approx_guests_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct guests per visit-export location."""
    from lapsewatch.plans import whatif

    return whatif.approx_guests_per_location(vis.clean_visit_rows(_read(spark, data_dir, "guest_visits")))


def approx_inactive_days_quantiles(
    spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Approximate inactive-day percentiles per inclusion outcome."""
    from lapsewatch.plans import whatif

    return whatif.inactive_days_quantiles(load_report(spark, data_dir, params))


def call_sheets_by_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """The inactivity list as call sheets: one row per phone number, written in one folder per location.

    Listed guests without any working number are written to ``guests_without_number``.
    """
    from lapsewatch.plans.call_sheets import call_sheets, listed_guests
    from lapsewatch.plans.export import write_tables

    root = out_dir or new_work_dir(spark, "call-sheets")
    guests = _written(spark, "listed_guests", listed_guests(load_report(spark, data_dir, params, checkpoint=True)), None)
    sheets = _written(spark, "call_sheets", call_sheets(guests, params.today), root)
    write_tables(spark, {"by_location": sheets.withColumn("location", F.col("location_code"))}, root, folders_by="location")
    _written(spark, "guests_without_number", guests.where(F.col("number").isNull()).drop("number"), root)
    return sheets


# ---- header binding, table choice, export and the end-to-end run ---------------------------
def bind_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binding of each export's headers to its report schema's logical fields.

    Raises :class:`ReportValidationError` naming the export and its columns when a
    required field has no header.  Only the exports' schemas are read.
    """
    from lapsewatch.sources.schemas import BENEFIT_SCHEMA, INVOICE_SCHEMA, VISIT_SCHEMA, bind_export

    rows = []
    for table, schema in (
        ("guest_visits", VISIT_SCHEMA),
        ("package_invoices", INVOICE_SCHEMA),
        ("benefit_lines", BENEFIT_SCHEMA),
    ):
        rows += bind_export(_read(spark, data_dir, table), schema, table).binding_rows()
    return spark.createDataFrame(rows, "report string, field string, column string, required boolean")


def pick_best_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report schema, the export table (among all tables of the folder) that covers it best.

    Every table of the folder is a candidate for every report, the way a
    workbook's sheets are; the chosen table, its bound columns and the number of
    candidates checked are reported.
    """
    from lapsewatch.sources.exports import EXPORT_TABLES
    from lapsewatch.sources.schemas import REPORT_SCHEMAS, pick_best_table

    candidates = {stem: _read(spark, data_dir, stem) for stem in EXPORT_TABLES.values()}
    rows = []
    for report, schema in REPORT_SCHEMAS.items():
        chosen = pick_best_table(candidates, schema)
        rows.append(
            (report, chosen.table_name, len(schema.spellings), len(chosen.columns), ", ".join(sorted(chosen.columns)))
        )
    return spark.createDataFrame(
        rows, "report string, table_name string, fields bigint, bound_fields bigint, bound string"
    )


def export_report_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: ReportParams = REPORT_PARAMS,
) -> DataFrame:
    """Write every report table to its own folder under ``out_dir`` and list what was written.

    Without ``out_dir`` the tables go to a fresh folder under the session's
    checkpoint folder.
    """
    from lapsewatch.plans.export import report_tables, write_tables, written_summary

    report = load_report(spark, data_dir, params, checkpoint=True)
    written = write_tables(spark, report_tables(report), out_dir or new_work_dir(spark, "report"))
    report_integrity(report)
    return written_summary(spark, written)


def build_lapse_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    params: ReportParams = REPORT_PARAMS,
    skip_empty_rows: bool = False,
) -> DataFrame:
    """End-to-end run: read and bind the exports, build and write every table, return the inactivity list.

    Headers are bound first (a missing required field fails before any data is
    read), whole-cell NA words become nulls, and every list, rollup and counter
    table is published under ``out_dir`` as the run of the report's date.  The published
    inactivity list is returned.  ``skip_empty_rows`` leaves out rows without any cell.
    """
    from lapsewatch.plans.export import bound_report_inputs, report_tables
    from lapsewatch.plans.publish import publish_run, read_published

    inputs = bound_report_inputs(spark, data_dir, skip_empty_rows=skip_empty_rows)
    report = LapseReport(**inputs, params=params, checkpoint=True)
    root, run_date = out_dir or new_work_dir(spark, "report"), params.today.date()
    publish_run(spark, report_tables(report), root, run_date)
    report_integrity(report)
    return read_published(spark, root, "inactivity_list", run_date)


def publish_report_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Publish the report of the month's start and then the current one, each as a whole; list what readers find.

    The first uses only visits exported by its date.
    """
    from lapsewatch.plans.export import report_tables
    from lapsewatch.plans.publish import publish_run, published_row_counts

    root = out_dir or new_work_dir(spark, "published")
    exports = [_read(spark, data_dir, t) for t in ("guest_visits", "package_invoices", "benefit_lines", "service_categories")]
    for run in (_month_start(params), params):
        known = exports[0].where(F.col("exported_at") < local_timestamp(run.today)) if run is not params else exports[0]
        report = LapseReport(known, *exports[1:], run, checkpoint=True)
        publish_run(spark, report_tables(report), root, run.today.date())
    return published_row_counts(spark, root)


def write_readable_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Both lists as staff open them, written as CSV with their summaries, benefit lists and pivots."""
    from lapsewatch.plans.readable import write_readable_reports as write

    report = load_report(spark, data_dir, params, checkpoint=True)
    return write(spark, report, out_dir or new_work_dir(spark, "readable"))


def quarantine_unusable_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Every export cell that the report cannot use, with its place and fault, written to a quarantine table."""
    from lapsewatch.operators.faults import unusable_cells

    tables = (_read(spark, data_dir, name) for name in ("guest_visits", "package_invoices", "benefit_lines"))
    return _written(spark, "unusable_cells", unusable_cells(*tables, params), out_dir)


# ---- newly joined branches ---------------------------------------------------------------------
NEW_BRANCHES = ("east", "west")


def report_new_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """The inactivity lists of the new branches, each from its own exports, written as one table."""
    from lapsewatch.plans.branches import branch_reports, combined_list

    combined = combined_list(branch_reports(spark, data_dir, NEW_BRANCHES, params))
    return _written(spark, "inactivity_list_new_branches", combined, out_dir)


def new_branch_metrics(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """All counters of the new branches' runs."""
    from lapsewatch.plans.branches import branch_reports, combined_metrics

    return combined_metrics(branch_reports(spark, data_dir, NEW_BRANCHES, params))


# ---- branches that upload workbooks --------------------------------------------------------------
def _uploads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in ("uploaded_sheets", "uploaded_rows")]


def _uploaded_reports(spark: SparkSession, data_dir: str, params: ReportParams):
    from lapsewatch.plans.uploads import uploaded_reports

    categories = null_na_words(_read(spark, data_dir, "service_categories"))
    return uploaded_reports(spark, *_uploads(spark, data_dir), categories, params, new_work_dir(spark, "uploads"))


def report_uploaded_branches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """The inactivity lists of all branches from the workbooks they uploaded, written as one table.

    Written beside it: ``rejected_uploads``, in which no sheet has the required columns, with the headers
    found, and ``incomplete_branches``, which have no list because an export is missing.
    """
    from lapsewatch.plans.export import write_tables
    from lapsewatch.plans.uploads import combined_list

    reports, root = _uploaded_reports(spark, data_dir, params), out_dir or new_work_dir(spark, "report")
    listed = combined_list(reports)
    name = "inactivity_list_uploaded_branches"
    written = write_tables(spark, {name: listed, "rejected_uploads": reports.rejected, "incomplete_branches": reports.incomplete}, root)
    for table in written[1:]:
        if table.row_count:
            log.warning("%s: %d, see %s", table.table_name.replace("_", " "), table.row_count, table.path)
    return spark.read.schema(listed.schema).parquet(written[0].path)


def unrecognized_package_statuses(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Status wordings of uploading branches that no inclusion rule knows; their quiet packages are missing from the lists.

    Logs a warning for each branch that has any.
    """
    from lapsewatch.plans.uploads import unrecognized_statuses

    found = _written(spark, "unrecognized_statuses", unrecognized_statuses(_uploaded_reports(spark, data_dir, params), params), None)
    for row in found.groupBy("branch_code").agg(F.sum("quiet_packages").alias("n")).toLocalIterator():
        log.warning("branch %s: %d quiet packages have a status that no rule knows", row.branch_code, row.n)
    return found


def returns_after_listing(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Per branch, upload and reason, how many guests on that day's inactivity list have visited since."""
    from lapsewatch.plans.returns import returns_after_listing as run

    return run(spark, *_uploads(spark, data_dir), params, new_work_dir(spark, "returns"))


def package_balance_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Periods in which each package of the uploading branches had the same sessions left and status.

    With the ``state_dir`` of an earlier run only uploads that have arrived since are read.
    """
    from lapsewatch.plans.balance_history import balance_periods, merge_uploads

    shown, uploads = merge_uploads(spark, *_uploads(spark, data_dir), _state_dir(spark, "balance-history", state_dir))
    return balance_periods(shown.read(), uploads.read())


# ---- continuous and incremental runs ---------------------------------------------------------
# Each run keeps its checkpoint and tables in a fresh folder under the session's
# checkpoint folder; pass ``state_dir`` to resume an earlier run instead.
def _state_dir(spark: SparkSession, purpose: str, state_dir: str | None) -> str:
    return state_dir or new_work_dir(spark, purpose)


def stream_latest_visits(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Best visit per guest maintained while the visit export streams in."""
    from lapsewatch.streaming.visits import BEST_VISIT_COLUMNS
    from lapsewatch.streaming.visits import stream_latest_visits as run

    table = run(spark, data_dir, _state_dir(spark, "stream-visits", state_dir), params.today)
    return table.read().select(*BEST_VISIT_COLUMNS)


def incremental_visit_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Best visit per guest maintained by merging the export days that have arrived since the last run."""
    from lapsewatch.streaming.visits import BEST_VISIT_COLUMNS
    from lapsewatch.streaming.visits import incremental_visit_merge as run

    table = run(spark, _read(spark, data_dir, "guest_visits"), _state_dir(spark, "merge-visits", state_dir), params.today)
    return table.read().select(*BEST_VISIT_COLUMNS)


def stream_invoice_dedup(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Invoicing rows without their exact repeats, emitted as the export streams in."""
    from lapsewatch.streaming.invoices import stream_invoice_dedup as run

    return run(spark, data_dir, _state_dir(spark, "stream-invoices", state_dir))


def stream_benefit_totals(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Benefit totals per (guest, invoice) maintained while benefit lines stream in."""
    from lapsewatch.streaming.benefits import stream_benefit_totals as run

    return run(spark, data_dir, _state_dir(spark, "stream-benefits", state_dir)).read()


def stream_inactivity_list(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, params: ReportParams = REPORT_PARAMS
) -> DataFrame:
    """Invoice-grain inactivity list maintained while all three exports stream in."""
    from lapsewatch.streaming.inactivity import stream_inactivity_list as run

    return run(spark, data_dir, _state_dir(spark, "stream-inactivity", state_dir), params).current_list()


# ---- reference-data and export gaps ---------------------------------------------------------
def uncategorized_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services used by benefit lines but missing from the category table."""
    from lapsewatch.operators.gaps import uncategorized_services as run

    dim = cat.service_category_dim(_read(spark, data_dir, "service_categories"))
    return run(ben.clean_benefit_lines(_read(spark, data_dir, "benefit_lines")), dim)


def register_gap_causes(spark: SparkSession, data_dir: str, params: ReportParams = REPORT_PARAMS) -> DataFrame:
    """Each reconciliation difference between report and package register with its likely cause."""
    from lapsewatch.operators.gaps import register_gap_causes as run

    r = load_report(spark, data_dir, params)
    register = _read(spark, data_dir, "package_register")
    deduped = inv.drop_exact_repeats(r.raw_invoices).withColumn("guest_code", clean_code("guest_code"))
    return run(qa.reconcile_keys(r.decided, register), register, r.best_visits, deduped)
