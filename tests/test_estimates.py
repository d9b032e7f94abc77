"""Approximate queries against exact brute force."""

from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.operators import visits as vis


def test_guests_per_location_within_five_percent_and_exact_when_small(spark, data_root):
    data = f"{data_root}/sf0.1"
    approx = {r.location_code: r.approx_guests for r in jobs.approx_guests_per_location(spark, data).collect()}
    rows = vis.clean_visit_rows(jobs._read(spark, data, "guest_visits")).where(F.col("guest_code").isNotNull())
    exact = {r[0]: r[1] for r in rows.groupBy("location_code").agg(F.count_distinct("guest_code")).collect()}
    assert set(approx) == set(exact)
    for loc, n in exact.items():
        if n < 100:
            assert approx[loc] == n
        else:
            assert abs(approx[loc] - n) <= 0.05 * n


def test_quantiles_are_group_values_within_rank_error(spark, data_root):
    data = f"{data_root}/sf0.01"
    got = {r.outcome: r for r in jobs.approx_inactive_days_quantiles(spark, data).collect()}
    status = jobs.invoice_status(spark, data).where(F.col("inactive_days").isNotNull())
    groups = {}
    for r in status.select(F.coalesce("match_reason", F.lit("none")).alias("o"), "inactive_days").collect():
        groups.setdefault(r.o, []).append(r.inactive_days)
    assert set(got) == set(groups)
    for outcome, values in groups.items():
        values.sort()
        n = len(values)
        assert got[outcome].n == n
        for q, v in ((0.5, got[outcome].p50), (0.9, got[outcome].p90), (0.99, got[outcome].p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1
