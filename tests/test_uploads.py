"""Uploaded workbooks: all branches at once must give what each branch gives alone."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row

from lapsewatch import jobs
from lapsewatch.params import ReportParams
from lapsewatch.plans.balance_history import balance_periods, merge_uploads
from lapsewatch.plans.call_sheets import phone_number
from lapsewatch.plans.report import LapseReport, choose_key_mode
from lapsewatch.session import new_work_dir
from lapsewatch.sources.exports import NA_WORDS, null_na_words
from lapsewatch.sources.schemas import REPORT_SCHEMAS

PERIOD = ("branch_code", "guest_code", "invoice_no", "valid_from", "valid_to", "balance_sessions", "package_status")
SHEETS = "sheet_id long, branch_code string, report string, uploaded_at timestamp_ntz, sheet_name string, headers array<string>"


def _latest_exports(data_dir, spark, until=dt.datetime.max):
    """Bound rows of each branch's latest exports by a time, chosen and bound one sheet at a time."""
    cells = defaultdict(list)
    for row in spark.read.parquet(f"{data_dir}/uploaded_rows.parquet").collect():
        cells[row.sheet_id].append((row.row_id, [None if c in NA_WORDS else c for c in row.cells]))
    uploads = defaultdict(list)
    for sheet in spark.read.parquet(f"{data_dir}/uploaded_sheets.parquet").collect():
        if cells[sheet.sheet_id] and sheet.uploaded_at <= until:
            schema = REPORT_SCHEMAS[sheet.report]
            bound = schema.bind(sheet.headers)
            places = {name: sheet.headers.index(header) for name, header in bound.items()}
            uploads[sheet.branch_code, sheet.report, sheet.uploaded_at].append((len(schema.lacking(bound)), sheet.sheet_id, places))
    latest = defaultdict(dict)
    for (branch, report, _), sheets in sorted(uploads.items()):
        lacking, sheet_id, places = min(sheets, key=lambda s: s[:2])
        if not lacking:
            get = lambda row, at: row[at] if at < len(row) else None
            rows = [(n, *(get(row, at) for at in places.values())) for n, row in cells[sheet_id] if any(c is not None for c in row)]
            latest[branch][report] = (rows, "line_no long, " + ", ".join(f"{name} string" for name in places))
    return {branch: exports for branch, exports in latest.items() if len(exports) == 3}


@pytest.fixture(scope="module")
def single_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    categories = null_na_words(spark.read.parquet(f"{data_dir}/service_categories.parquet"))
    runs = {}
    for branch, exports in _latest_exports(data_dir, spark).items():
        visits, invoices, benefits = (spark.createDataFrame(*exports[report]) for report in ("visit", "invoice", "benefit"))
        mode = choose_key_mode(benefits.columns, invoices.columns)
        runs[branch] = LapseReport(visits, invoices, benefits, categories, jobs.REPORT_PARAMS, key_mode=mode)
    return runs


def test_combined_list_equals_a_run_per_branch(spark, data_root, scratch, single_runs):
    found = jobs.report_uploaded_branches(spark, f"{data_root}/sf0.001", scratch)
    expected = Counter((branch, *row) for branch, run in single_runs.items() for row in run.inactivity_list.collect())
    assert len({run.key_mode for run in single_runs.values()}) > 1 and expected
    assert Counter(map(tuple, found.collect())) == expected
    incomplete = {row.branch_code for row in spark.read.parquet(f"{scratch}/incomplete_branches").collect()}
    everyone = {r.branch_code for r in spark.read.parquet(f"{data_root}/sf0.001/uploaded_sheets.parquet").collect()}
    assert incomplete == everyone - set(single_runs)


def test_unrecognized_statuses_equal_a_run_per_branch(spark, data_root, single_runs):
    packages, guests, quiet = Counter(), defaultdict(set), Counter()
    for branch, run in single_runs.items():
        for row in run.invoice_status.collect():
            status = row.effective_status.strip().lower()
            if status not in ("active", "closed", "refunded"):
                packages[branch, status] += 1
                guests[branch, status].add(row.guest_code)
                quiet[branch, status] += row.inactive_days is not None and row.inactive_days >= 60
    found = jobs.unrecognized_package_statuses(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(row) for row in found} == {(*key, n, len(guests[key]), quiet[key]) for key, n in packages.items()}


def test_no_uploads_give_an_empty_list(spark, data_root, scratch):
    for name in ("uploaded_sheets", "uploaded_rows", "service_categories"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/in/{name}.parquet")
    assert jobs.report_uploaded_branches(spark, f"{scratch}/in").collect() == []


def test_balance_history_in_any_order_of_arrival(spark):
    # Made-up uploads of one branch: (day, lines of guest, invoice, balance, status).
    days = [
        (1, [("A", "1", "2", "Active"), ("A", "1", "3", None), ("B", "2", None, None)]),
        (2, [("A ", "1", "5", "Active"), ("B", "2", "x", None)]),
        (3, [("B", "2", "1", None)]),
        (4, [("A", "1", "5", "Active"), ("B", "2", "1", "Closed"), (None, "3", "1", None), ("C", None, "1", None)]),
    ]
    at = lambda day: dt.datetime(2026, 1, day)
    headers = ["Guest Code", "Invoice No", "Balance", "Status"]
    sheets = spark.createDataFrame([(day, "b", "benefit", at(day), "Data", headers) for day, _ in days], SHEETS)
    lines = [(10 * day + n, day, list(cells)) for day, rows in days for n, cells in enumerate(rows)]
    rows = spark.createDataFrame(lines, "row_id long, sheet_id long, cells array<string>")
    expected = {
        ("b", "A", "1", at(1), at(3), 5.0, "Active"),
        ("b", "A", "1", at(4), None, 5.0, "Active"),
        ("b", "B", "2", at(1), at(3), None, None),
        ("b", "B", "2", at(3), at(4), 1.0, None),
        ("b", "B", "2", at(4), None, 1.0, "Closed"),
    }
    for first in ("sheet_id in (2, 4)", "sheet_id < 3", "true"):
        state = new_work_dir(spark, "history")
        merge_uploads(spark, sheets.where(first), rows, state)
        shown, uploads = merge_uploads(spark, sheets, rows, state)
        assert sorted(map(str, balance_periods(shown.read(), uploads.read()).collect())) == sorted(
            str(Row(**dict(zip(PERIOD, row)))) for row in expected
        )


def test_call_sheets_hold_each_listed_guest_once(spark, data_root, scratch):
    found = jobs.call_sheets_by_location(spark, f"{data_root}/odd", scratch).collect()
    called = [code for row in found for code in row.guest_codes]
    silent = [row.guest_code for row in spark.read.parquet(f"{scratch}/guests_without_number").collect()]
    listed = jobs.inactivity_list_invoices(spark, f"{data_root}/odd").collect()
    assert sorted(called + silent) == sorted({row.guest_code for row in listed})
    packages = Counter(row.guest_code for row in listed)
    best = {row.guest_code: row for row in jobs.clean_visits(spark, f"{data_root}/odd").collect()}
    today, never = jobs.REPORT_PARAMS.today, dt.datetime(1, 1, 1)
    for row in found:
        seen = lambda code: best[code].last_visit_date if (best[code].last_visit_date or dt.datetime.max) <= today else never
        latest = max(map(seen, row.guest_codes))
        assert row.location_code == best[min(code for code in row.guest_codes if seen(code) == latest)].location_code
        assert row.packages == sum(packages[code] for code in row.guest_codes) and row.guest_codes == sorted(row.guest_codes)
    assert len({row.number for row in found}) == len(found)
    assert spark.read.parquet(f"{scratch}/by_location").count() == len(found)


def test_a_phone_number_does_not_depend_on_punctuation(spark):
    cells = ["+1 (555) 010-2030", "555.010.2030", "1-555-010-2030", "010-2030", None, "+44 20 7946 0018 1"]
    found = spark.createDataFrame([(c,) for c in cells], "phone string").select(phone_number("phone")).collect()
    assert [row[0] for row in found] == ["5550102030"] * 3 + [None, None, "4420794600181"]


def test_returns_equal_a_run_per_listing(spark, data_root, single_runs):
    data_dir, today = f"{data_root}/sf0.001", jobs.REPORT_PARAMS.today
    found = {tuple(row)[:3]: tuple(row)[3:] for row in jobs.returns_after_listing(spark, data_dir).collect()}
    assert len({branch for branch, _, _ in found}) > 3 and any(returned for _, returned in found.values())
    branch = min(set(single_runs) & {b for b, _, _ in found})
    since = {row.guest_code: row.last_visit_date for row in single_runs[branch].best_visits.collect()}
    for listed_at in {at for b, at, _ in found if b == branch}:
        exports = _latest_exports(data_dir, spark, listed_at)[branch]
        visits, invoices, benefits = (spark.createDataFrame(*exports[report]) for report in ("visit", "invoice", "benefit"))
        day = ReportParams(today=dt.datetime.combine(listed_at, dt.time()), threshold_days=60)
        guests = defaultdict(set)
        for row in LapseReport(visits, invoices, benefits, params=day).inactivity_invoices.collect():
            guests[row.match_reason].add(row.guest_code)
        back = lambda codes: sum(since.get(code) is not None and listed_at < since[code] <= today for code in codes)
        assert {r: v for (b, at, r), v in found.items() if (b, at) == (branch, listed_at)} == {r: (len(g), back(g)) for r, g in guests.items()}
