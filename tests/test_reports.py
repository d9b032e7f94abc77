"""Reports for people, reports of new branches and the errors that a run logs."""

import logging

from lapsewatch import jobs
from lapsewatch.params import ReportParams
from lapsewatch.plans.export import report_integrity


def test_surplus_guests_are_logged_as_an_error(spark, data_root, caplog):
    report = jobs.load_report(spark, f"{data_root}/sf0.001", ReportParams(today=jobs.REPORT_PARAMS.today))
    with caplog.at_level(logging.ERROR):
        assert report_integrity(report).first().ok and not caplog.records
        report.__dict__["visit_rows"] = report.visit_rows.limit(1)
        report.__dict__["inactive_decided"] = report.inactive_decided
        assert not report_integrity(report, "test").first().ok
    assert "names" in caplog.text


def test_branches_without_guest_codes_warn_of_shared_numbers(spark, data_root, caplog):
    with caplog.at_level(logging.WARNING):
        metrics = {(r.branch, r.Metric): r.Value for r in jobs.new_branch_metrics(spark, f"{data_root}/odd").collect()}
    assert int(metrics["west", "benefit_ambiguous_unresolved_rows"]) > 0
    assert "west" in caplog.text and "east" not in caplog.text
