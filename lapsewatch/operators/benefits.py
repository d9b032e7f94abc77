"""Benefit lines: cleaning, per-key totals in three key modes, and match diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, coerce_number, name_key
from lapsewatch.operators.keys import NULL_INVOICE_KEY, invoice_key
from lapsewatch.params import KeyMode


def clean_benefit_lines(benefits: DataFrame, use_guest: bool = True) -> DataFrame:
    """Clean every benefit line: guest code, numeric balance and package-name key.

    With ``use_guest`` lines whose cleaned guest code is null are dropped; without
    it the guest column is ignored entirely (key modes that match without a guest).
    Repeated lines are kept: they count twice in totals, as the export says.
    """
    def text(name: str) -> Column:
        if name in benefits.columns:
            return F.col(name)
        return F.lit(None).cast("string").alias(name)

    if use_guest and "guest_code" in benefits.columns:
        guest = clean_code("guest_code").alias("guest_code")
    else:
        guest = F.lit(None).cast("string").alias("guest_code")
    lines = benefits.select(
        F.col("line_no"),
        guest,
        F.col("invoice_no"),
        text("package_name"),
        text("benefit_name"),
        text("package_status"),
        coerce_number("balance_qty").alias("balance_qty"),
        name_key(text("package_name")).alias("name_key"),
    )
    if use_guest:
        lines = lines.where(F.col("guest_code").isNotNull())
    return lines


def benefit_keys(mode: KeyMode) -> list[str]:
    """Columns (present on both sides after :func:`with_match_keys`) that match lines to invoices."""
    if mode is KeyMode.GUEST_INVOICE:
        return ["guest_code", "inv_key"]
    if mode is KeyMode.INVOICE_PACKAGE:
        return ["inv_key", "name_key"]
    return ["inv_key"]


def with_match_keys(df: DataFrame, package_name: str = "package_name") -> DataFrame:
    """Add ``inv_key`` and (if missing) ``name_key`` used by every key mode."""
    out = df.withColumn("inv_key", invoice_key("invoice_no"))
    if "name_key" not in out.columns:
        out = out.withColumn("name_key", name_key(package_name))
    return out


def benefit_totals(lines: DataFrame, keys: Sequence[str], others: Sequence[Column] = ()) -> DataFrame:
    """Per-key totals of benefit lines.

    ``balance_total`` is the sum of readable balances (null when none is readable,
    never 0); ``package_status`` is the non-null status of the smallest
    ``line_no``, as stored; ``lines`` counts lines, repeats included.  All three are
    map-side combinable, so a hot key is reduced before the shuffle.  ``others`` are further aggregates.
    """
    status = F.col("package_status")
    return lines.groupBy(*keys).agg(
        F.sum("balance_qty").alias("balance_total"),
        F.min_by(status, F.when(status.isNotNull(), F.col("line_no"))).alias("package_status"),
        F.count(F.lit(1)).alias("lines"),
        *others,
    )


def totals_for_matching(lines: DataFrame, mode: KeyMode) -> DataFrame:
    """Totals keyed for matching, including the null-invoice key.

    The null-invoice key keeps its line count (its lines still expand into the
    detail lists) but gets no balance or status: a null invoice number matches
    detail lines yet never a total.  Lines that carry their ``individual_category`` also
    give the distinct categories of the key, ``line_categories``.
    """
    keys = benefit_keys(mode)
    named = "individual_category" in lines.columns
    sets = [F.collect_set("individual_category").alias("line_categories")] if named else []
    totals = benefit_totals(with_match_keys(lines), keys, sets)
    is_null_key = F.col("inv_key") == F.lit(NULL_INVOICE_KEY)
    return totals.select(
        *keys,
        F.when(~is_null_key, F.col("balance_total")).alias("balance_sessions"),
        F.when(~is_null_key, F.col("package_status")).alias("benefit_status"),
        F.col("lines").alias("benefit_lines"),
        *(["line_categories"] if named else []),
    )


def mixed_null_balance_keys(lines: DataFrame) -> DataFrame:
    """(guest, invoice) keys mixing readable and unreadable balances."""
    bal = F.col("balance_qty")
    return (
        lines.where(F.col("invoice_no").isNotNull())
        .groupBy("guest_code", "invoice_no")
        .agg(
            F.count_if(bal.isNull()).alias("null_lines"),
            F.count(bal).alias("known_lines"),
            F.sum(bal).alias("balance_total"),
        )
        .where((F.col("null_lines") > 0) & (F.col("known_lines") > 0))
    )


def largest_guests(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` guests by benefit lines, with their share of all lines.

    Per-guest counts combine map-side; the top-k is a bounded take-ordered, and
    the overall line count is a scalar subquery.
    """
    from pyspark.sql import Window

    total = lines.agg(F.count(F.lit(1))).scalar()
    per_guest = lines.groupBy("guest_code").agg(F.count(F.lit(1)).alias("lines"))
    ranked = per_guest.orderBy(F.col("lines").desc(), F.col("guest_code").asc()).limit(top)
    w = Window.orderBy(F.col("lines").desc(), F.col("guest_code").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"),
        "guest_code",
        "lines",
        (F.col("lines") / total).alias("share"),
    )
