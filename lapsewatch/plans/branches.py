"""Reports of newly joined branches, whose systems send exports of their own.

A branch's tables are named after it (``east_visits``, ``east_invoices``, ``east_benefits``).
Their headers are bound like those of any export.  What a branch does not send counts as
unknown, and its benefits are matched by the strongest key that its columns allow.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import quality as qa
from lapsewatch.params import KeyMode, ReportParams
from lapsewatch.plans.export import bound_report_inputs, report_integrity, run_counters
from lapsewatch.plans.report import LapseReport
from lapsewatch.sources.exports import EXPORT_TABLES

log = logging.getLogger(__name__)

# Names under which a run's counters list the tables it read.
TABLE_METRICS = {"visits": "visit_sheet_name", "invoices": "invoicing_sheet_name", "benefits": "benefit_sheet_name"}


def branch_tables(branch: str) -> dict[str, str]:
    """The tables of one branch; all branches share the category table."""
    return {**{export: f"{branch}_{export}" for export in TABLE_METRICS}, "categories": EXPORT_TABLES["categories"]}


def branch_reports(spark: SparkSession, data_dir: str, branches: Sequence[str], params: ReportParams) -> dict[str, LapseReport]:
    """One report run per branch.  All headers are bound here, before any run starts."""
    inputs = {b: bound_report_inputs(spark, data_dir, skip_empty_rows=True, tables=branch_tables(b)) for b in branches}
    return {b: LapseReport(**tables, params=params, checkpoint=True) for b, tables in inputs.items()}


def combined_list(reports: dict[str, LapseReport]) -> DataFrame:
    """The inactivity lists of all branches, each row with its branch."""
    lists = [r.inactivity_list.select(F.lit(branch).alias("branch"), "*") for branch, r in reports.items()]
    return reduce(DataFrame.unionByName, lists)


def branch_metrics(branch: str, report: LapseReport) -> DataFrame:
    """All counters of a branch's run, with the tables read, as (branch, Metric, Value)."""
    tables = branch_tables(branch)
    facts = {metric: tables[export] for export, metric in TABLE_METRICS.items()}
    facts["benefit_has_guest_code"] = str("guest_code" in report.raw_benefits.columns)
    counters = run_counters(report)
    if report.key_mode is KeyMode.INVOICE:
        counters = (*counters, qa.shared_number_rows(report.clean_invoices))
    else:
        facts["benefit_ambiguous_unresolved_rows"] = "0"
    return qa.metric_value_table(*counters, extra=facts).select(F.lit(branch).alias("branch"), "Metric", "Value")


def combined_metrics(reports: dict[str, LapseReport]) -> DataFrame:
    """The counters of all branches.

    Logs a warning where balances may belong to another guest, and an error where a
    list names more guests than its visit export.
    """
    metrics = reduce(DataFrame.unionByName, [branch_metrics(b, r) for b, r in reports.items()]).checkpoint()
    for row in metrics.where("Metric = 'benefit_ambiguous_unresolved_rows' and Value <> '0'").collect():
        log.warning("%s: %s invoice rows may carry another guest's balance", row.branch, row.Value)
    for branch, report in reports.items():
        report_integrity(report, branch)
    return metrics
