"""Readers of the raw exports and the binding of their headers to report schemas."""

from lapsewatch.sources.exports import EXPORT_TABLES, drop_empty_rows, null_na_words, read_export, read_exports
from lapsewatch.sources.schemas import (
    BENEFIT_SCHEMA,
    INVOICE_SCHEMA,
    VISIT_SCHEMA,
    ReportSchema,
    ReportValidationError,
    BoundExport,
    bind_export,
    pick_best_table,
)

__all__ = [
    "EXPORT_TABLES",
    "read_export",
    "read_exports",
    "null_na_words",
    "drop_empty_rows",
    "BENEFIT_SCHEMA",
    "INVOICE_SCHEMA",
    "VISIT_SCHEMA",
    "ReportSchema",
    "ReportValidationError",
    "BoundExport",
    "bind_export",
    "pick_best_table",
]
