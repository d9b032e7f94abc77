"""Header binding, candidate-table choice and export writing."""

import pytest

from lapsewatch import jobs
from lapsewatch.sources.exports import null_na_words, read_export
from lapsewatch.sources.schemas import (
    BENEFIT_SCHEMA,
    INVOICE_SCHEMA,
    VISIT_SCHEMA,
    ReportValidationError,
    bind_export,
    pick_best_table,
)


def test_headers_bind_by_preferred_spelling():
    assert VISIT_SCHEMA.bind(["Guest Code", "UserCode"]) == {"guest_code": "UserCode"}
    assert INVOICE_SCHEMA.bind(["Invoice No.", "x"]) == {"invoice_no": "Invoice No."}
    assert BENEFIT_SCHEMA.bind(["BLR guest", "Guest-Code"]) == {"guest_code": "Guest-Code"}
    assert BENEFIT_SCHEMA.bind(["BLR guest", "Balance", "X guest"]) == {"guest_code": "BLR guest", "balance_qty": "Balance"}
    assert INVOICE_SCHEMA.bind(["Status", "status "]) == {"status": "status "}
    assert VISIT_SCHEMA.bind(["Telephone"]) == {}


def test_repeated_csv_header_binds_to_its_last_column(spark, scratch):
    # Made-up rows for the test.
    with open(f"{scratch}/guest_visits.csv", "w") as fh:
        fh.write("Guest Code,Guest Code,Last Visit\nG1,G2,13-04-2026\n")
    raw = read_export(spark, scratch, "guest_visits", fmt="csv")
    rows = bind_export(raw, VISIT_SCHEMA, "guest_visits").logical().collect()
    assert [(r.guest_code, r.last_visit_date) for r in rows] == [("G2", "13-04-2026")]


def test_header_queries_name_the_bound_columns(spark, data_root):
    bound = {tuple(r)[:3] for r in jobs.bind_report_headers(spark, f"{data_root}/odd").collect()}
    assert {("visit", "last_visit_date", "last_visit_date"), ("benefit", "balance_qty", "balance_qty")} <= bound
    chosen = {r[0]: r[1] for r in jobs.pick_best_export_table(spark, f"{data_root}/odd").collect()}
    assert set(chosen) == {"visit", "invoice", "benefit"} and chosen["visit"].endswith("visits")


def test_csv_export_with_odd_headers_binds_and_nulls_na_words(spark, scratch):
    # Made-up rows for the test.
    text = (
        "UserCode,Last Visit,Mobile Number,Blank\n"
        "  G1 ,13-04-2026,555,\n"
        "N/A,#N/A,NULL,x\n"
    )
    path = f"{scratch}/guest_visits.csv"
    with open(path, "w") as fh:
        fh.write(text)
    raw = read_export(spark, scratch, "guest_visits", fmt="csv")
    bound = bind_export(raw, VISIT_SCHEMA, "guest_visits")
    assert bound.columns == {"guest_code": "UserCode", "last_visit_date": "Last Visit", "phone": "Mobile Number"}
    rows = null_na_words(bound.logical()).orderBy("line_no").collect()
    assert [r.guest_code for r in rows] == ["  G1 ", None]
    assert rows[1].last_visit_date is None and rows[1].phone is None


def test_missing_required_field_names_export_and_columns(spark):
    df = spark.createDataFrame([("a", "b")], "Guest string, Amount string")
    with pytest.raises(ReportValidationError, match="Package Invoicing Report.*Guest, Amount"):
        bind_export(df, INVOICE_SCHEMA, "invoices")


def test_pick_best_table_prefers_fewest_missing_and_skips_empty(spark):
    empty = spark.createDataFrame([], "UserCode string, lastvisit string")
    partial = spark.createDataFrame([("G1",)], "UserCode string")
    full = spark.createDataFrame([("G1", "13-04-2026")], "`Guest Code` string, `Last Visit Date` string")
    chosen = pick_best_table({"empty": empty, "partial": partial, "full": full}, VISIT_SCHEMA)
    assert chosen.table_name == "full"
    with pytest.raises(ReportValidationError, match="partial: \\[UserCode\\]"):
        pick_best_table({"empty": empty, "partial": partial}, VISIT_SCHEMA)


def test_export_replaces_tables_on_rerun(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    first = {r.table_name: r.row_count for r in jobs.export_report_tables(spark, data, scratch).collect()}
    second = {r.table_name: r.row_count for r in jobs.export_report_tables(spark, data, scratch).collect()}
    assert first == second and len(first) == 9
    for name, count in first.items():
        assert spark.read.parquet(f"{scratch}/{name}").count() == count
    written = spark.read.parquet(f"{scratch}/inactivity_list")
    expected = jobs.inactivity_list(spark, data)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_repeated_rows_agree_in_unbound_columns_too(spark, scratch):
    # Made-up rows for the test: the second one differs from the first only in a column without a field.
    from lapsewatch.operators.invoices import exact_repeat_groups

    rows = [(1, "G1", "I1", "01-01-2026", "Ann"), (2, "G1", "I1", "01-01-2026", "Bob"), (3, "G1", "I1", "01-01-2026", "Ann")]
    raw = spark.createDataFrame(rows, "line_no long, UserCode string, `Invoice No` string, `Start Date` string, seller string")
    bound = bind_export(raw, INVOICE_SCHEMA, "invoices").logical(others=True)
    assert [tuple(r) for r in exact_repeat_groups(bound).collect()] == [(1, 2)]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_rows_of_several_files_are_numbered_in_file_order(spark, scratch, fmt):
    for part in range(3):
        rows = spark.range(part * 100, part * 100 + 100).selectExpr("cast(id as string) as guest_code").coalesce(1)
        rows.write.format(fmt).option("header", "true").save(f"{scratch}/guest_visits.{fmt}/part={part}")
    read = read_export(spark, scratch, "guest_visits", fmt).select("line_no", "guest_code").collect()
    assert sorted((r.line_no, int(r.guest_code)) for r in read) == [(n, n) for n in range(300)]


def test_rows_without_any_cell_are_dropped_when_asked(spark):
    from lapsewatch.sources.exports import drop_empty_rows

    df = spark.createDataFrame(
        [(1, "G1", None), (2, None, None), (3, None, "x")], "line_no long, guest_code string, phone string"
    )
    assert [r.line_no for r in drop_empty_rows(df).orderBy("line_no").collect()] == [1, 3]


def test_failed_write_leaves_the_earlier_table(spark, scratch):
    from lapsewatch.plans.export import write_tables

    good = spark.range(3)
    write_tables(spark, {"numbers": good}, scratch)
    with pytest.raises(Exception, match="no luck"):
        write_tables(spark, {"numbers": good.selectExpr("raise_error('no luck') as id")}, scratch)
    assert spark.read.parquet(f"{scratch}/numbers").count() == 3
    write_tables(spark, {"numbers": spark.range(5)}, scratch)
    assert spark.read.parquet(f"{scratch}/numbers").count() == 5
