"""Laws every report run must satisfy, whatever the data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.params import REASON_ACTIVE_UNUSED, REASON_REDEEMED, KeyMode


@pytest.fixture(scope="module")
def report(spark, data_root):
    return jobs.load_report(spark, f"{data_root}/odd")


def _keys(df):
    return {(r[0], r[1]) for r in df.select("guest_code", "invoice_no").distinct().collect()}


def test_invoice_grain_is_unique_per_guest_and_invoice(report):
    grain = report.invoice_status
    assert grain.count() == grain.select("guest_code", "invoice_no").distinct().count()


def test_inactivity_list_is_inside_full_list(report):
    assert _keys(report.inactivity_list) <= _keys(report.full_list)


def test_reasons_follow_their_rules(report):
    rows = report.inactivity_invoices.collect()
    assert rows
    for r in rows:
        assert r.inactive_days >= 60
        status = r.effective_status.strip().lower()
        if r.match_reason == REASON_REDEEMED:
            assert r.balance_sessions == 0 and status == "closed"
        else:
            assert r.match_reason == REASON_ACTIVE_UNUSED and status == "active"


def test_expanded_rows_equal_lines_or_one_per_invoice(report):
    lines = report.decided.select(F.sum(F.greatest(F.coalesce("benefit_lines", F.lit(0)), F.lit(1)))).first()[0]
    assert report.full_list.count() == lines


def test_invoice_level_list_equals_deduplicated_full_list(report):
    cols = [c for c in report.full_benefit_list.columns]
    literal = report.full_list.select(*cols).distinct()
    assert literal.exceptAll(report.full_benefit_list).count() == 0
    assert report.full_benefit_list.exceptAll(literal).count() == 0


def test_pivot_grand_total_is_invoice_rows(report):
    total = (
        report.dated_status_pivot_full.where((F.col("dated_2025") == "Grand Total") & (F.col("package_status") == "Grand Total"))
        .first()
        .invoice_count
    )
    assert total == report.full_benefit_list.count()


def test_threshold_sweep_never_grows(spark, data_root):
    rows = jobs.threshold_sweep(spark, f"{data_root}/odd").collect()
    by_reason = {}
    for r in rows:
        by_reason.setdefault(r.match_reason, []).append((r.threshold, r.invoices))
    for series in by_reason.values():
        counts = [n for _, n in sorted(series)]
        assert counts == sorted(counts, reverse=True)


def test_one_location_equals_a_run_on_its_rows_alone(spark, data_root):
    data = f"{data_root}/odd"
    everything = jobs.report_all_locations(spark, data).where(F.col("location_code") == "L003").drop("location_code")
    visits = jobs._read(spark, data, "guest_visits").where(F.col("location_code") == "L003")
    alone = jobs.LapseReport(
        visits,
        jobs._read(spark, data, "package_invoices"),
        jobs._read(spark, data, "benefit_lines"),
        jobs._read(spark, data, "service_categories"),
        jobs.REPORT_PARAMS,
    ).inactivity_invoices
    assert everything.exceptAll(alone).count() == 0 and alone.exceptAll(everything).count() == 0


def test_key_modes_agree_when_keys_are_unambiguous(spark, data_root):
    data = f"{data_root}/sf0.001"
    guest = jobs.load_report(spark, data, key_mode=KeyMode.GUEST_INVOICE).inactivity_invoices
    colliding = jobs.colliding_invoice_numbers(spark, data).select("invoice_no")
    for mode in (KeyMode.INVOICE_PACKAGE, KeyMode.INVOICE):
        other = jobs.load_report(spark, data, key_mode=mode).inactivity_invoices
        a = guest.join(colliding, "invoice_no", "left_anti").select("guest_code", "invoice_no", "inactive_days")
        b = other.join(colliding, "invoice_no", "left_anti").select("guest_code", "invoice_no", "inactive_days")
        assert a.count() > 0
        assert a.join(b, ["guest_code", "invoice_no"], "inner").count() > 0.9 * a.count()


def test_results_do_not_depend_on_input_partitioning(spark, data_root):
    data = f"{data_root}/odd"
    base = jobs.load_report(spark, data)
    shuffled = jobs.LapseReport(
        base.raw_visits.repartition(7),
        base.raw_invoices.repartition(5),
        base.raw_benefits.repartition(3),
        base.raw_categories.repartition(2),
        base.params,
    )
    a, b = base.inactivity_list, shuffled.inactivity_list
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_as_of_last_month_start_matches_a_run_with_that_clock(spark, data_root):
    data = f"{data_root}/odd"
    snap = jobs.as_of_snapshots(spark, data).where(F.col("as_of") == dt.date(2026, 7, 1))
    params = jobs.REPORT_PARAMS.with_today(dt.datetime(2026, 7, 1))
    direct = jobs.rule_split_counts(spark, data, params)
    want = {(r.match_reason, r.invoices, r.guests) for r in direct.collect()}
    got = {(r.match_reason, r.invoices, r.guests) for r in snap.collect()}
    assert got == want


def test_guest_count_integrity_holds(spark, data_root):
    row = jobs.guest_count_integrity(spark, f"{data_root}/odd").first()
    assert row.ok and row.final_guests <= row.visit_guests


def test_notes_report_every_nonzero_counter(spark, data_root):
    notes = {r.code: r.rows for r in jobs.quality_notes(spark, f"{data_root}/odd").collect()}
    counters = jobs.invoice_quality_counts(spark, f"{data_root}/odd").first()
    assert notes.get("exact_repeats") == counters.invoicing_exact_duplicate_rows_dropped
    assert "guest_count_integrity" not in notes


@pytest.mark.parametrize("whole_key_rows", [1_000_000, 1])
@pytest.mark.parametrize("checkpoint", [False, True])
@pytest.mark.parametrize("mode, summaries", [
    (KeyMode.GUEST_INVOICE, {"g1": ("Facial, Hair, Other", "Facial, Other"), "g2": ("Hair", None)}),
    (KeyMode.INVOICE, {"g1": ("Facial, Hair, Other", "Facial, Other"), "g2": ("Other", None)}),
])
def test_category_summaries_cover_all_lines_of_a_guest(spark, mode, summaries, checkpoint, whole_key_rows):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    report = jobs.LapseReport(
        table([(1, "g1", "2026-01-01"), (2, "g2", "2026-07-01")], "line_no long, guest_code string, last_visit_date string"),
        table(
            [(1, "g1", "a", "Active"), (2, "g1", "b", "Paused"), (3, "g1", "c", "Active"), (4, "g2", None, "Active")],
            "line_no long, guest_code string, invoice_no string, status string",
        ).selectExpr("*", "'p' as package_name", "'2025-01-01' as package_start_date"),
        table(
            [(1, "g1", "a", "peel"), (2, "g1", "a", "peel"), (3, "g1", "b", "cut"), (4, "g1", "b", None), (5, "g2", None, "cut")],
            "line_no long, guest_code string, invoice_no string, benefit_name string",
        ).selectExpr("*", "'1' as balance_qty"),
        table([(1, "Peel", "Facial"), (2, "Cut", "Hair")], "line_no long, service_name string, treatment_type string"),
        jobs.REPORT_PARAMS,
        key_mode=mode,
        checkpoint=checkpoint,
        whole_key_rows=whole_key_rows,
    )
    rows = report.full_rows.select("guest_code", "summary", "inactive_summary").distinct().collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == summaries and len(rows) == 2
    assert {r.guest_code: r.summary for r in report.guest_summary_full.collect()} == {g: s[0] for g, s in summaries.items()}
    assert {r.guest_code: r.summary for r in report.guest_summary_inactive.collect()} == {"g1": summaries["g1"][1]}


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    from lapsewatch.operators.keys import large_keys, salted_join

    # Made-up rows: guest 'H' is hot (six rows), 'M' has no partner, one key is null.
    big = spark.createDataFrame(
        [(i, "H") for i in range(6)] + [(10, "A"), (11, "M"), (12, None)], "line_no long, guest_code string"
    )
    small = spark.createDataFrame([("H", "p1"), ("A", "p2"), ("Z", "p3")], "guest_code string, phone string")
    (large,) = large_keys(big, ["guest_code"], whole_rows=2)
    assert list(large.pieces.values()) == [3]
    salted = salted_join(big, small, "guest_code", F.col("line_no"), large, how=how)
    plain = big.join(small, "guest_code", how)
    assert sorted(map(tuple, salted.select(*plain.columns).collect()), key=str) == sorted(
        map(tuple, plain.collect()), key=str
    )


def test_benefits_without_names_or_guests_expand_nothing(spark, data_root):
    data = f"{data_root}/sf0.001"
    tables = [jobs._read(spark, data, t) for t in ("guest_visits", "package_invoices", "benefit_lines", "service_categories")]
    nameless = jobs.LapseReport(*tables[:2], tables[2].drop("benefit_name"), tables[3], jobs.REPORT_PARAMS)
    assert nameless.full_list.count() == nameless.invoice_status.count()
    guestless = jobs.LapseReport(*tables[:2], tables[2].drop("guest_code", "package_name"), tables[3], jobs.REPORT_PARAMS)
    unnumbered = guestless.full_list.where("invoice_no is null")
    assert unnumbered.count() == guestless.invoice_status.where("invoice_no is null").count()


def test_status_history_counts_months_in_a_row(spark, data_root):
    data = f"{data_root}/sf0.001"
    history = jobs.guest_status_history(spark, data).cache()
    this_year = history.where("as_of >= date '2026-01-01'").groupBy("as_of", "match_reason")
    counted = this_year.agg(F.count("*").alias("invoices"), F.count_distinct("guest_code").alias("guests"))
    snapshots = jobs.as_of_snapshots(spark, data).select(*counted.columns)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, snapshots.collect()))
    months = {}
    for row in sorted(history.collect(), key=lambda r: r.as_of):
        key, month = (row.guest_code, row.invoice_no), row.as_of.year * 12 + row.as_of.month
        before, length = months.get(key, (None, 0))
        months[key] = (month, length + 1 if before == month - 1 else 1)
        assert row.months_listed == months[key][1]


def test_changes_hold_the_current_list(spark, data_root):
    data = f"{data_root}/sf0.001"
    changes = jobs.list_changes_since_last_run(spark, data).cache()
    assert {r.change for r in changes.select("change").distinct().collect()} <= {"new", "gone", "kept"}
    current = changes.where("change <> 'gone'").select("guest_code", "invoice_no", "phone", "match_reason")
    listed = jobs.inactivity_list_invoices(spark, data).select(*current.columns)
    assert current.exceptAll(listed).count() == 0 and listed.exceptAll(current).count() == 0


def test_large_keys_of_several_columns_come_from_one_pass(spark):
    from lapsewatch.operators.keys import large_keys, salted_join

    # Made-up lines: one package of guest 'H' has most of them, another guest's package has no number.
    rows = [("H", "vI1", n) for n in range(500)] + [("H", f"vJ{n}", n) for n in range(300)] + [("G", "n", n) for n in range(200)]
    lines = spark.createDataFrame(rows, "guest_code string, inv_key string, line_no long")
    packages, guests = large_keys(lines, ["guest_code", "inv_key"], ["guest_code"], whole_rows=100)
    assert sorted(packages.pieces.values()) == [2, 5] and sorted(guests.pieces.values()) == [2, 8]
    invoices = lines.select("guest_code", "inv_key").distinct()
    joined = salted_join(lines, invoices, ["guest_code", "inv_key"], F.col("line_no"), packages)
    assert joined.select(*lines.columns).exceptAll(lines).count() == 0 and joined.count() == len(rows)
    assert large_keys(lines, ["guest_code"])[0].pieces == {}  # small exports are joined plainly


def test_visit_periods_hold_the_best_visit_of_every_date(spark):
    import random

    from lapsewatch.functions import local_timestamp
    from lapsewatch.operators.visits import best_visit_per_guest
    from lapsewatch.plans.whatif import visit_periods

    rng = random.Random(4)
    days = [None, *(dt.datetime(2026, 1, 1) + dt.timedelta(days=n) for n in range(0, 150, 7)), dt.datetime(2026, 3, 1)]
    rows = [(n, f"G{rng.randrange(40)}", rng.choice(days), f"p{n}") for n in range(200)]  # made-up visits
    visits = spark.createDataFrame(rows, "line_no long, guest_code string, last_visit_date timestamp_ntz, phone string").repartition(5)
    dates = [dt.datetime(2026, month, 1) for month in range(1, 6)]
    found = {r.guest_code: r.periods for r in visit_periods(visits, F.array(*map(local_timestamp, dates))).collect()}
    for at, date in enumerate(dates):
        best = {r.guest_code: (r.last_visit_date, r.phone) for r in best_visit_per_guest(visits, date).collect()}
        assert {guest: tuple([p for p in periods if p.start <= at][-1].visit) for guest, periods in found.items()} == best


def test_visits_are_not_copied_for_each_date(spark, data_root):
    plan = jobs.as_of_snapshots(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.index("Generate explode") < plan.index("Join Inner")  # above the join
