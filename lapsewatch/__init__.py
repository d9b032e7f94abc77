"""lapsewatch: package-lapse analytics for prepaid-package service businesses, on Spark.

The library reads three raw business exports (guest visits, package invoices and
package benefit lines) plus a service-category table, cleans their codes, dates
and balances, scopes invoices to guests who visit, reconciles balances and
statuses across the exports, and decides which packages are fully redeemed or
still active while the guest has gone quiet.  Every step is a DataFrame
expression, join, aggregate or window, so the same code runs on a laptop sample
or on a cluster.
"""

from lapsewatch.params import ReportParams, KeyMode

__all__ = ["ReportParams", "KeyMode"]
