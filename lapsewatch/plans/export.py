"""Writing a report run's tables, one folder per table, and the end-to-end run.

The run's heavy intermediates (the invoice-grain decision and the expanded
list) are written first as tables in Spark's checkpoint folder
(which cuts the lineage and survives the loss of executors); the
tables are cheap projections and rollups of those.  They are written beside their
places and moved to ``<out_dir>/<table>`` when all are complete, so a failure leaves earlier
outputs untouched and a rerun with the same inputs replaces every table with
identical content.  Row counts are observed while writing, so no table is read
twice.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import quality as qa
from lapsewatch.operators import invoices as inv
from lapsewatch.plans.report import LapseReport
from lapsewatch.session import checkpoint_root, hadoop_path
from lapsewatch.sources.exports import EXPORT_TABLES, drop_empty_rows, null_na_words, read_export
from lapsewatch.sources.schemas import BENEFIT_SCHEMA, INVOICE_SCHEMA, VISIT_SCHEMA, bind_export

log = logging.getLogger(__name__)

# Tables a report run writes, in writing order.
REPORT_TABLES = (
    "full_list",
    "inactivity_list",
    "guest_summary_full",
    "guest_summary_inactive",
    "full_benefit_list",
    "full_benefit_list_inactive",
    "dated_status_pivot_full",
    "dated_status_pivot_inactive",
    "metric_value_table",
)


def run_counters(report: LapseReport) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three one-row counter tables of a run: visits, invoices and benefit matching."""
    colliding = inv.colliding_invoice_numbers(report.clean_invoices)
    return (
        report.visit_counts,
        qa.invoice_quality_counts(report.raw_invoices, report.best_visits, report.clean_invoices, colliding),
        qa.benefit_match_counts(report.raw_benefits, report.decided, report.params),
    )


def report_metrics(report: LapseReport) -> DataFrame:
    """Every counter of the run as (Metric, Value) rows."""
    has_guest = str("guest_code" in report.raw_benefits.columns)
    return qa.metric_value_table(*run_counters(report), extra={"benefit_has_guest_code": has_guest})


def report_integrity(report: LapseReport, name: str = "report") -> DataFrame:
    """Compare the guests of the inactivity list with those of the visit export, and log an error if it names more."""
    counted = qa.guest_count_integrity(report.inactive_decided, report.visit_counts)
    row = counted.first()
    if not row.ok:
        log.error("%s: the inactivity list names %d guests, its visit export only %d", name, row.final_guests, row.visit_guests)
    return counted.sparkSession.createDataFrame([row], counted.schema)


def report_tables(report: LapseReport) -> dict[str, DataFrame]:
    """The written tables of a run, by table name.

    The heavy intermediates are materialised here, before anything is written.
    """
    report.full_rows
    return {
        "full_list": report.full_list,
        "inactivity_list": report.inactivity_list,
        "guest_summary_full": report.guest_summary_full,
        "guest_summary_inactive": report.guest_summary_inactive,
        "full_benefit_list": report.full_benefit_list,
        "full_benefit_list_inactive": report.full_benefit_list_inactive,
        "dated_status_pivot_full": report.dated_status_pivot_full,
        "dated_status_pivot_inactive": report.dated_status_pivot_inactive,
        "metric_value_table": report_metrics(report),
    }


@dataclass
class WrittenTable:
    table_name: str
    path: str
    row_count: int


def write_tables(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet", folders_by: str | None = None, **options: str
) -> list[WrittenTable]:
    """Write each table to ``out_dir/<name>`` and observe its row count.

    All tables are written beside their places first and moved there when the last one is
    complete, so a failure leaves every earlier table as it was and nothing of the new ones.
    Earlier tables move to ``_replaced``, which Spark's readers skip.  ``folders_by`` names a column
    whose values get a folder each.
    """
    checkpoint_root(spark)
    run, root = uuid.uuid4().hex, out_dir.rstrip("/")
    staged, fs = hadoop_path(spark, f"{root}/_staged-{run}")
    written = []
    try:
        for name, df in tables.items():
            obs = Observation(f"rows_{name}")
            counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
            counted.write.format(fmt).options(**options).save(f"{root}/_staged-{run}/{name}", partitionBy=folders_by)
            written.append(WrittenTable(name, f"{root}/{name}", int(obs.get["rows"])))
        for table in written:
            place, _ = hadoop_path(spark, table.path)
            if fs.exists(place):
                aside, _ = hadoop_path(spark, f"{root}/_replaced/{run}")
                fs.mkdirs(aside)
                _move(fs, place, hadoop_path(spark, f"{root}/_replaced/{run}/{table.table_name}")[0])
            _move(fs, hadoop_path(spark, f"{root}/_staged-{run}/{table.table_name}")[0], place)
    finally:
        fs.delete(staged, True)
    return written


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")


def written_table(spark: SparkSession, name: str, df: DataFrame, out_dir: str) -> DataFrame:
    """``df`` as written to ``out_dir/<name>``."""
    (written,) = write_tables(spark, {name: df}, out_dir)
    return spark.read.schema(df.schema).parquet(written.path)


def written_summary(spark: SparkSession, written: list[WrittenTable]) -> DataFrame:
    return spark.createDataFrame(
        [(w.table_name, w.row_count) for w in written], "table_name string, row_count bigint"
    )


def bound_report_inputs(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    skip_empty_rows: bool = False,
    tables: dict[str, str] = EXPORT_TABLES,
) -> dict[str, DataFrame]:
    """Read the exports named in ``tables``, bind their headers (failing early) and null whole-cell NA words.

    With ``skip_empty_rows`` rows with no cell at all are dropped (blank
    spreadsheet rows); by default every stored row counts in the counters.
    Returns the logical visit, invoice and benefit tables and the category table.
    The invoices keep their unbound columns, because repeated rows are equal in all columns.
    """

    def read(name: str) -> DataFrame:
        cells = null_na_words(read_export(spark, data_dir, tables[name], fmt))
        return drop_empty_rows(cells) if skip_empty_rows else cells

    visits = bind_export(read("visits"), VISIT_SCHEMA, tables["visits"], ("line_no", "location_code"))
    invoices = bind_export(read("invoices"), INVOICE_SCHEMA, tables["invoices"])
    benefits = bind_export(read("benefits"), BENEFIT_SCHEMA, tables["benefits"])
    return {
        "visits": visits.logical(),
        "invoices": invoices.logical(others=True),
        "benefits": benefits.logical(),
        "categories": read("categories"),
    }
