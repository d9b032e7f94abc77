"""Invoicing report: repeats, scoping to visited guests, keep-first per key, eras."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, local_timestamp, name_key, with_parsed_date
from lapsewatch.operators.keys import LargeKeys, first_per_key, invoice_key, salted_join
from lapsewatch.params import ReportParams

INVOICE_FIELDS = ("guest_code", "invoice_no", "package_name", "package_start_date", "status")


def _data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "line_no"]


def exact_repeat_groups(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Groups of rows equal in every column but ``line_no`` (raw text, nulls equal).

    One row per group with two or more members: its first ``line_no`` and size.
    A plain group-by: partial counts are combined map-side, so a row repeated
    millions of times costs one buffer per task, not one task.
    """
    cols = list(columns or _data_columns(raw))
    return (
        raw.groupBy(*cols)
        .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_line_no", "copies")
    )


def drop_exact_repeats(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row (smallest ``line_no``) of every group of exact repeats."""
    cols = list(columns or _data_columns(raw))
    return raw.groupBy(*cols).agg(F.min("line_no").alias("line_no")).select("line_no", *cols)


def clean_invoice_rows(invoices: DataFrame) -> DataFrame:
    """Invoice rows with cleaned guest codes (null codes kept, for counting)."""
    cols = [F.col("line_no"), clean_code("guest_code").alias("guest_code"), F.col("invoice_no")]
    for name in ("package_name", "package_start_date", "status"):
        if name in invoices.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return invoices.select(*cols)


def era_label(d: Column, params: ReportParams) -> Column:
    """Era of a package creation date; undated packages fall in the older era."""
    return F.when(d >= local_timestamp(params.era_cutoff), F.lit(params.era_new_label)).otherwise(
        F.lit(params.era_old_label)
    )


def kept_invoices(invoice_rows: DataFrame) -> DataFrame:
    """First row by ``line_no`` per (guest, invoice number), null numbers being equal.

    This also drops exact repeated export rows, since a repeat shares its key with an
    earlier row and is never first.  It runs on the scanned rows, so Spark's exchange on the full
    key carries a map-side limit and a hot key is cut before the shuffle.
    """
    rows = invoice_rows.where(F.col("guest_code").isNotNull()).withColumn("inv_key", invoice_key("invoice_no"))
    return first_per_key(rows, ["guest_code", "inv_key"], [F.col("line_no").asc()])


def with_era(kept: DataFrame, params: ReportParams) -> DataFrame:
    """Parse the package creation date and add its era."""
    return with_parsed_date(kept, "package_start_date").withColumn(
        "package_year_bucket", era_label(F.col("package_start_date"), params)
    )


def scope_invoices(
    invoice_rows: DataFrame,
    best_visits: DataFrame,
    params: ReportParams,
    scope: Sequence[str] = (),
    large: LargeKeys | None = None,
) -> DataFrame:
    """Scoped invoice grain of cleaned invoice rows: see :func:`scope_kept_invoices`."""
    return scope_kept_invoices(kept_invoices(invoice_rows), best_visits, params, scope, large)


def scope_kept_invoices(
    kept: DataFrame,
    best_visits: DataFrame,
    params: ReportParams,
    scope: Sequence[str] = (),
    large: LargeKeys | None = None,
) -> DataFrame:
    """Scoped invoice grain: one row per (guest, invoice) of guests in the visit report.

    Scope depends on the guest only, so :func:`kept_invoices` may come first.  Then
    the inner join with the best-visit table (one row per guest, or per scope
    value and guest) scopes the invoices and attaches the chosen visit, phone
    and location; guests that are ``large`` are spread over
    several tasks (see :func:`salted_join`).

    Output: line_no, guest_code, invoice_no, inv_key, package_name,
    package_start_date (parsed), status, package_year_bucket, visit_date, phone,
    visit_line_no, the scope and location columns and further columns of ``kept``.
    """
    visit_cols = [
        *scope,
        "guest_code",
        F.col("last_visit_date").alias("visit_date"),
        "phone",
        F.col("line_no").alias("visit_line_no"),
    ]
    if "location_code" in best_visits.columns and "location_code" not in scope:
        visit_cols.append(F.col("location_code").alias("visit_location_code"))
    visits = best_visits.select(*visit_cols)
    joined = salted_join(kept, visits, "guest_code", F.col("inv_key"), large)
    return with_era(joined, params)


def first_invoice_per_key(invoice_rows: DataFrame) -> DataFrame:
    """Organisation-wide invoice dimension: first row per (guest, invoice) and its copy count."""
    rows = invoice_rows.where(F.col("guest_code").isNotNull())
    others = F.struct("line_no", "package_name", "status", "package_start_date")
    first = rows.groupBy("guest_code", "invoice_no").agg(F.min_by(others, "line_no").alias("_first"), F.count("*").alias("copies"))
    return with_parsed_date(first.select("guest_code", "invoice_no", "_first.*", "copies"), "package_start_date").select(
        "guest_code", "invoice_no", "line_no", "package_name", "status", "package_start_date", "copies"
    )


def colliding_invoice_numbers(scoped: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Non-null invoice numbers held by two or more guests, and whether the package agrees."""
    return (
        scoped.where(F.col("invoice_no").isNotNull())
        .groupBy(*scope, "invoice_no")
        .agg(
            F.count_distinct("guest_code").alias("guests"),
            F.count_distinct(name_key("package_name")).alias("_keys"),
        )
        .where(F.col("guests") >= 2)
        .select(*scope, "invoice_no", "guests", (F.col("_keys") == 1).alias("same_package"))
    )


def out_of_scope_guests(deduped_rows: DataFrame, best_visits: DataFrame, large: LargeKeys | None = None) -> DataFrame:
    """Invoice guests absent from the visit report, with their invoice row counts."""
    coded = deduped_rows.where(F.col("guest_code").isNotNull())
    visitors = best_visits.select("guest_code")
    return (
        salted_join(coded, visitors, "guest_code", F.col("line_no"), large, how="left_anti")
        .groupBy("guest_code")
        .agg(F.count(F.lit(1)).alias("invoice_rows"))
    )
