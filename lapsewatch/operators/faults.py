"""Export cells that a report cannot use, for correction at their source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, coerce_number, local_timestamp, with_parsed_date
from lapsewatch.params import ReportParams


def _faulty(rows: DataFrame, table: str, unreadable: dict[str, Column], future: dict[str, Column]) -> DataFrame:
    """One row per faulty cell among the columns of ``unreadable``, which says when a cell that is there has no value."""
    cells = []
    for name, unread in unreadable.items():
        fault = F.when(clean_code(name).isNull(), "missing").when(unread, "unreadable").when(future.get(name, F.lit(False)), "future")
        cells.append(F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell"), fault.alias("fault")))
    return rows.select(F.lit(table).alias("table_name"), "line_no", F.inline(F.array(*cells))).where("fault is not null")


def unusable_cells(visits: DataFrame, invoices: DataFrame, benefits: DataFrame, params: ReportParams) -> DataFrame:
    """Codes, numbers and dates that are missing, unreadable or in the future: table, ``line_no``, column, cell and fault."""
    never = F.lit(False)
    visits = with_parsed_date(visits.select("line_no", "guest_code", "last_visit_date"), "last_visit_date", "_date")
    invoices = with_parsed_date(
        invoices.select("line_no", "guest_code", "invoice_no", "package_start_date"), "package_start_date", "_date"
    )
    undated = F.col("_date").isNull()
    late = {"last_visit_date": F.col("_date") > local_timestamp(params.today)}
    parts = [
        _faulty(visits, "guest_visits", {"guest_code": never, "last_visit_date": undated}, late),
        _faulty(invoices, "package_invoices", {"guest_code": never, "invoice_no": never, "package_start_date": undated}, {}),
        _faulty(
            benefits, "benefit_lines", {"guest_code": never, "invoice_no": never, "balance_qty": coerce_number("balance_qty").isNull()}, {}
        ),
    ]
    return reduce(DataFrame.unionByName, parts)
