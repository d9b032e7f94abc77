"""Notes of a report run: what its counters say, how many rows it concerns, and what to do.

A note is a line of NOTES: the counter that triggers it, its level and code, what
happened and what the reader should do.  The counters are turned into rows inside Spark and meet the
notes in a join; nothing is collected to the driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.quality import combine_rows
from lapsewatch.params import KeyMode


class Note(NamedTuple):
    counter: str
    level: str
    code: str
    happened: str
    advice: str


NOTES = [
    Note("visit_blank_guest_code_rows", "WARNING", "visit_blank_codes", "visit rows without a guest code", "Complete the codes at the location and export again."),
    Note("invoicing_blank_guest_code_rows", "WARNING", "invoice_blank_codes", "invoices without a buyer", "Look up the buyers; these packages appear on no list."),
    Note("benefit_blank_guest_code_rows", "WARNING", "benefit_blank_codes", "benefit lines without a guest code", "Their sessions are missing from the balances; complete the codes."),
    Note("future_last_visit_rows", "WARNING", "future_visits", "packages whose guest seems to have visited after the report date", "Correct the visit dates; until then the purchase date counts."),
    Note("invoices_without_benefit_match", "WARNING", "unmatched_invoices", "packages without a readable balance", "Check their benefit lines before calling them redeemed."),
    Note("guests_without_last_visit", "INFO", "missing_visits", "packages of guests without a visit date", "Ask the location when they last came."),
    Note("last_visit_filled_from_creation_date", "INFO", "visit_fallback", "packages judged by their purchase date", "Read their inactive days as an upper bound."),
    Note("invoicing_rows_outside_visit_scope", "INFO", "out_of_scope", "invoices of guests whom no location reports", "Nothing, if other branches serve them."),
    Note("invoicing_exact_duplicate_rows_dropped", "INFO", "exact_repeats", "repeated invoice rows, each counted once", "Nothing; the export wrote them twice."),
]

#: What two guests with one invoice number mean for each way of matching benefits.
SHARED_NUMBERS = {
    KeyMode.GUEST_INVOICE: ("INFO", "Nothing; the guest code keeps their balances apart."),
    KeyMode.INVOICE_PACKAGE: ("INFO", "Compare balances where both guests hold the same package."),
    KeyMode.INVOICE: ("ERROR", "Do not rely on their balances; export the benefits with guest codes."),
}


def quality_notes(
    visits: DataFrame,
    invoices: DataFrame,
    benefits: DataFrame,
    integrity: DataFrame,
    sample: DataFrame,
    key_mode: KeyMode,
) -> DataFrame:
    """One row per triggered note: level (ERROR, WARNING or INFO), code, rows concerned and message."""
    level, advice = SHARED_NUMBERS[key_mode]
    notes = [
        Note("surplus_guests", "ERROR", "guest_count_integrity", "guests on the inactivity list beyond those of the visit report", "Discard this report; its matching is wrong."),
        Note("invoicing_colliding_invoice_numbers", level, "colliding_invoices", "invoice numbers shared by several guests", advice),
        *NOTES,
    ]
    examples = sample.agg(F.array_join(F.array_sort(F.collect_list("guest_code")), ", ").alias("examples"))
    surplus = F.when(~F.col("ok"), F.col("final_guests") - F.col("visit_guests")).alias("surplus_guests")
    counters = combine_rows(visits, invoices, benefits, integrity.select("ok", surplus), examples)
    known = counters.sparkSession.createDataFrame(notes, ", ".join(f"{name} string" for name in Note._fields))
    values = F.map_from_arrays(
        F.array(*(F.lit(n.counter) for n in notes)), F.array(*(F.col(n.counter).cast("bigint") for n in notes))
    )
    rows = counters.select("examples", F.explode(values).alias("counter", "rows")).where("rows > 0")
    for_example = F.when((F.col("code") == "missing_visits") & (F.col("examples") != ""), F.concat(F.lit(" For example: "), "examples", F.lit(".")))
    message = F.concat(F.col("rows").cast("string"), F.lit(" "), "happened", F.lit(". "), "advice", F.coalesce(for_example, F.lit("")))
    return rows.join(F.broadcast(known), "counter").select("level", "code", "rows", message.alias("message"))
