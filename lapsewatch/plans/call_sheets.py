"""Call sheets: whom each location should call, with a working number and no number called twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import local_timestamp
from lapsewatch.operators.visits import best_visit_per_guest
from lapsewatch.plans.report import LapseReport


def phone_number(phone: Column | str) -> Column:
    """Digits of a phone cell, without the country code 1; null if they are too few to call."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    own = F.when((F.length(digits) == 11) & digits.startswith("1"), F.substr(digits, F.lit(2))).otherwise(digits)
    return F.when(F.length(own) >= 10, own)


def listed_guests(report: LapseReport) -> DataFrame:
    """Guests of the inactivity list with ``number``, from their best visit row that has one, and their latest place."""
    listed = report.inactive_decided.groupBy("guest_code").agg(
        F.count("*").alias("packages"), F.max("inactive_days").alias("max_inactive_days")
    )
    callable_rows = report.visit_rows.withColumn("number", phone_number("phone")).where(F.col("number").isNotNull())
    numbers = best_visit_per_guest(callable_rows, report.params.today).select("guest_code", "number")
    places = report.best_visits.select("guest_code", "location_code", "last_visit_date")
    return listed.join(places, "guest_code").join(numbers, "guest_code", "left")


def call_sheets(guests: DataFrame, today: dt.datetime) -> DataFrame:
    """One row per number, for the location that one of its guests visited last."""
    seen = F.when(F.col("last_visit_date") <= local_timestamp(today), F.col("last_visit_date"))
    ago = F.coalesce(F.timestamp_diff("MICROSECOND", seen, local_timestamp(today)), F.lit(2**63 - 1))
    sheets = guests.where(F.col("number").isNotNull()).groupBy("number").agg(
        F.min_by("location_code", F.struct(ago, "guest_code")).alias("location_code"),
        F.array_sort(F.collect_list("guest_code")).alias("guest_codes"),
        F.sum("packages").alias("packages"),
        F.max("max_inactive_days").cast("int").alias("max_inactive_days"),
    )
    return sheets.select("location_code", "number", "guest_codes", "packages", "max_inactive_days")
