"""Physical-plan properties that keep the jobs scalable."""

import re

import pytest

from lapsewatch import jobs
from lapsewatch.operators.expand import LIST_COLUMNS
from lapsewatch.plans import report as report_plan
from lapsewatch.plans.export import bound_report_inputs
from lapsewatch.plans.report import LapseReport

BATCH_QUERIES = [
    "clean_visits",
    "clean_invoices",
    "invoice_status",
    "inactivity_list_invoice_package",
    "inactivity_list_invoice_only",
    "threshold_sweep",
    "report_all_locations",
    "largest_join_keys",
    "reconcile_control_list",
    "approx_guests_per_location",
    "approx_inactive_days_quantiles",
    "register_gap_causes",
    "uncategorized_services",
    "category_duplicates",
    "first_invoice_per_key",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def no_broadcast(spark):
    """Plans as a large run would get them: no join is small enough to broadcast."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_keep_first_steps_limit_rows_before_the_shuffle(spark, data_root, no_broadcast):
    plan = _plan(jobs.invoice_status(spark, f"{data_root}/sf0.001"))
    # one map-side limit for the best visit per guest and one for the first invoice row per key
    assert plan.count(", Partial") >= 2, plan


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_no_cross_products_and_no_python_in_plans(spark, data_root, no_broadcast, query):
    plan = _plan(getattr(jobs, query)(spark, f"{data_root}/sf0.001"))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{query}: {forbidden}"


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.visit_quality_counts(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<guest_code:string>" in plan, plan
    plan = _plan(jobs.coerce_balance_qty(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line_no:bigint,balance_qty:string>" in plan, plan


def test_category_dimension_is_broadcast_after_its_size_check(spark, data_root):
    plan = _plan(jobs.category_lookup(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("query", ["threshold_sweep", "control_list_subset"])
def test_counts_over_many_groups_take_one_shuffle_by_key(spark, data_root, query):
    plan = _plan(getattr(jobs, query)(spark, f"{data_root}/sf0.001"))
    keyed = re.findall(r"hashpartitioning\(guest_code#\d+, (?:match_reason|invoice_no)#\d+", plan)
    assert len(keyed) == 1, plan


def test_status_history_neither_shuffles_nor_sorts_months(spark, data_root):
    plan = _plan(jobs.guest_status_history(spark, f"{data_root}/sf0.001"))
    behind = plan.split("Generate posexplode(")[0]
    assert not re.search("Exchange|Sort|Window|Join", behind), behind


def _written_without_shuffle(report):
    lists = (report.full_list, report.inactivity_list, report.full_benefit_list, report.full_benefit_list_inactive)
    assert not any("Exchange" in _plan(df) for df in lists)


def test_lists_of_a_run_are_expanded_once(spark, data_root):
    _written_without_shuffle(jobs.load_report(spark, f"{data_root}/sf0.001", checkpoint=True))


def test_lists_of_a_run_over_bound_exports_are_expanded_once(spark, data_root):
    inputs = bound_report_inputs(spark, f"{data_root}/sf0.001")
    _written_without_shuffle(LapseReport(**inputs, params=jobs.REPORT_PARAMS, checkpoint=True))


def test_a_run_brings_its_invoices_to_their_guests_once(spark, data_root, no_broadcast, monkeypatch):
    plans, keep = [], report_plan.materialise
    monkeypatch.setattr(report_plan, "materialise", lambda df, purpose: plans.append(_plan(df)) or keep(df, purpose))
    inputs = bound_report_inputs(spark, f"{data_root}/sf0.001")
    LapseReport(**inputs, params=jobs.REPORT_PARAMS, checkpoint=True).full_rows
    by_guest = [len(re.findall(r"Exchange hashpartitioning\(guest_code#\d+, \d+\)", plan)) for plan in plans]
    # the visits, the invoices with their guests' best visits, and the lists
    assert by_guest == [1, 2, 0], plans
