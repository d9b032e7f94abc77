"""Run parameters of a lapse report and the fixed labels it emits."""

from __future__ import annotations

import datetime as dt
import enum
from dataclasses import dataclass, field, replace

# Era labels of the package creation date, split at the era cut-off.
ERA_NEW_LABEL = "1st Jan 2025 till date"
ERA_OLD_LABEL = "start of zenoti - 31st dec 2024"
ERA_CUTOFF = dt.datetime(2025, 1, 1)

# Customer activity labels.
ACTIVE = "Active"
INACTIVE = "Inactive"
CLOSED = "Closed"

# Inclusion reasons of the inactivity list.
REASON_REDEEMED = "Fully Redeemed & Inactive"
REASON_ACTIVE_UNUSED = "Active Package but Inactive"

# Category given to benefit lines whose service is not in the category table.
DEFAULT_CATEGORY = "Other"

# Label of the total rows and columns of the era-by-status cross-tab.
GRAND_TOTAL = "Grand Total"

# How many guest codes the missing-visit note quotes.
MISSING_VISIT_SAMPLE_SIZE = 15


class KeyMode(str, enum.Enum):
    """Which keys match benefit lines to invoices.

    GUEST_INVOICE is used when the benefit export has a guest column;
    INVOICE_PACKAGE when it lacks one but both exports name the package;
    INVOICE is the last resort and mixes lines of guests sharing a number.
    """

    GUEST_INVOICE = "guest_invoice"
    INVOICE_PACKAGE = "invoice_package"
    INVOICE = "invoice"


def _midnight_today() -> dt.datetime:
    return dt.datetime.combine(dt.date.today(), dt.time())


@dataclass(frozen=True)
class ReportParams:
    """Clock, threshold and era split of one report run.

    ``today`` is truncated to midnight; a visit later than that instant (even
    at 10:00 on the same day) counts as a future, erroneous visit.
    """

    today: dt.datetime = field(default_factory=_midnight_today)
    threshold_days: int = 60
    era_cutoff: dt.datetime = ERA_CUTOFF
    era_new_label: str = ERA_NEW_LABEL
    era_old_label: str = ERA_OLD_LABEL

    def __post_init__(self) -> None:
        if int(self.threshold_days) < 1:
            raise ValueError("threshold_days must be an integer >= 1")
        today = self.today
        if isinstance(today, dt.date) and not isinstance(today, dt.datetime):
            today = dt.datetime.combine(today, dt.time())
        object.__setattr__(self, "today", dt.datetime.combine(today.date(), dt.time()))
        object.__setattr__(self, "threshold_days", int(self.threshold_days))

    def with_today(self, today: dt.datetime | dt.date) -> "ReportParams":
        return replace(self, today=today)

    def with_threshold(self, days: int) -> "ReportParams":
        return replace(self, threshold_days=days)
