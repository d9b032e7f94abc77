"""Sessions left and status of every package over time, from successive benefit uploads.

An export shows only its own day.  What each upload shows is stored once, and a ledger names
the uploads that have been stored; periods are read off the stored uploads, so it does not matter in
which order they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.functions import clean_code, coerce_number
from lapsewatch.operators.benefits import benefit_totals
from lapsewatch.sources.uploads import chosen_sheets, upload_rows
from lapsewatch.streaming.tables import ChangeTable

PACKAGE = ("branch_code", "guest_code", "invoice_no")
UPLOADS = "branch_code string, uploaded_at timestamp_ntz, sheet_id long"
SHOWN = "branch_code string, uploaded_at timestamp_ntz, guest_code string, invoice_no string, balance_total double, package_status string"


def shown_packages(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Balance and status of the packages in each benefit upload; without a guest column a package is its invoice number."""
    named = uploads.withColumn("has_guest", F.map_contains_key("places", F.lit("guest_code")))
    lines = upload_rows(rows, named).withColumns({"guest_code": clean_code("guest_code"), "balance_qty": coerce_number("balance_qty")})
    known = F.col("invoice_no").isNotNull() & (F.col("guest_code").isNotNull() | ~F.col("has_guest"))
    return benefit_totals(lines.where(known), [*PACKAGE, "uploaded_at"])


def merge_uploads(spark: SparkSession, sheets: DataFrame, rows: DataFrame, state_dir: str) -> tuple[ChangeTable, ChangeTable]:
    """Store the accepted benefit uploads that are not stored yet; returns what they show and the ledger.

    The ledger is written last.  After a stop in between, the same uploads are stored again, which replaces them.
    """
    shown = ChangeTable(spark, f"{state_dir}/shown", [*PACKAGE, "uploaded_at"], StructType.fromDDL(SHOWN))
    ledger = ChangeTable(spark, f"{state_dir}/uploads", ["branch_code", "uploaded_at"], StructType.fromDDL(UPLOADS))
    accepted = chosen_sheets(sheets.where("report = 'benefit'"), rows).where(F.size("lacking") == 0)
    fresh = accepted.join(ledger.read(), ["branch_code", "uploaded_at"], "left_anti")
    if not fresh.isEmpty():
        batch = 1 + max([-1, *shown.committed_batches(), *ledger.committed_batches()])
        shown.append(shown_packages(rows, fresh), batch)
        ledger.append(fresh, batch)
    return shown, ledger


def balance_periods(shown: DataFrame, uploads: DataFrame) -> DataFrame:
    """Longest runs of a branch's consecutive uploads that show a package with the same balance and status."""
    in_branch = Window.partitionBy("branch_code").orderBy("uploaded_at")
    numbered = uploads.select(
        "branch_code", "uploaded_at", F.row_number().over(in_branch).alias("n"), F.lead("uploaded_at").over(in_branch).alias("until")
    )
    package = Window.partitionBy(*PACKAGE).orderBy("n")
    # Sums of the same parts may differ in their last digits.
    state = F.struct(F.round("balance_total", 6), "package_status")
    same = (F.lag("n").over(package) == F.col("n") - 1) & F.lag(state).over(package).eqNullSafe(state)
    marked = shown.join(numbered, ["branch_code", "uploaded_at"]).withColumn("starts", F.when(same, 0).otherwise(1))
    runs = marked.withColumn("run", F.sum("starts").over(package))
    return runs.groupBy(*PACKAGE, "run").agg(
        F.min("uploaded_at").alias("valid_from"),
        F.max_by("until", "n").alias("valid_to"),
        F.min_by("balance_total", "n").alias("balance_sessions"),
        F.min_by("package_status", "n").alias("package_status"),
    ).drop("run")
