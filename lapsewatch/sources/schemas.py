"""Report schemas, and the binding of an export's headers to their fields.

Exports arrive with headers that vary between systems and versions (``Guest Code``,
``UserCode``, ``BLR guest`` ...).  A schema lists the spellings of each field, the preferred
one first, and turns them into one index from spelling to field.  An export is bound by
looking up each of its headers once; of the headers found for a field the one with the most
preferred spelling stays.  No data is read, and Spark prunes every unbound column at the scan.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = frozenset(string.ascii_lowercase + string.digits)


class ReportValidationError(ValueError):
    """An export lacks a required field; raised before any data work starts."""


def spelling(header: str) -> str:
    """What of a header counts in comparisons: its letters and digits, in lower case."""
    return "".join(filter(COMPARED.__contains__, str(header).lower()))


def written_headers(columns: list[str]) -> list[str]:
    """Headers as the file has them.

    Spark's CSV reader tells repeated headers apart by adding each one's position.
    """
    stems = [c.removesuffix(str(place)) for place, c in enumerate(columns)]
    repeated = Counter(stem for stem, c in zip(stems, columns) if stem != c)
    return [stem if repeated[stem] > 1 else c for stem, c in zip(stems, columns)]


@dataclass(frozen=True)
class ReportSchema:
    """Fields of one report: ``spellings`` by preference (``*x``: any header ending in x), and which are ``optional``."""

    report: str
    label: str
    spellings: dict[str, tuple[str, ...]]
    optional: frozenset[str] = frozenset()

    @cached_property
    def index(self) -> dict[str, list[tuple[str, int]]]:
        """Fields and preference of each spelling; endings keep their star."""
        found = defaultdict(list)
        for name, known in self.spellings.items():
            for rank, text in enumerate(known):
                found["*" * text.startswith("*") + spelling(text)].append((name, rank))
        return dict(found)

    def bind(self, columns: list[str]) -> dict[str, str]:
        """Column of each field that is present.

        Of several columns with the same spelling the last one counts, of several with the same ending the first.
        """
        offers: dict[str, tuple[int, int, str]] = {}
        endings = [text for text in self.index if text.startswith("*")]
        for place, (column, written) in enumerate(zip(columns, written_headers(columns))):
            own = spelling(written)
            hits = [(own, -place), *((text, place) for text in endings if own.endswith(text[1:]))]
            for text, order in hits:
                for name, rank in self.index.get(text, ()):
                    offers[name] = min(offers.get(name, (rank, order, column)), (rank, order, column))
        return {name: offers[name][2] for name in self.spellings if name in offers}

    def lacking(self, bound: dict[str, str]) -> list[str]:
        """Required fields without a column."""
        return [name for name in self.spellings if name not in bound and name not in self.optional]


# Header spellings of each export, as its source systems write them.
VISIT_SCHEMA = ReportSchema(
    "visit",
    "Org/Latest-Visit Report",
    {
        "guest_code": ("UserCode", "Guest Code", "GuestCode"),
        "last_visit_date": ("lastvisit", "Last Visit", "Last Visit Date"),
        "phone": ("Phone No", "Phone Number", "Mobile Number", "Mobile", "Phone"),
    },
    frozenset({"phone"}),
)
INVOICE_SCHEMA = ReportSchema(
    "invoice",
    "Package Invoicing Report",
    {
        "guest_code": ("Guest Code", "GuestCode", "guest", "UserCode"),
        "invoice_no": ("Package Invoice No", "Invoice No", "InvoiceNo"),
        "package_name": ("Package Name", "PackageName"),
        "package_start_date": ("Package Start Date", "Package Creation Date", "Start Date"),
        "status": ("Status", "Package Status"),
    },
    frozenset({"package_name", "status"}),
)
BENEFIT_SCHEMA = ReportSchema(
    "benefit",
    "Package Benefit Report",
    {
        "guest_code": ("Guest Code", "GuestCode", "UserCode", "*guest"),
        "invoice_no": ("Invoice No", "InvoiceNo", "Invoice Number"),
        "balance_qty": ("Balance Quantity", "Balance Sessions", "BalanceQty", "Balance"),
        "package_status": ("Package Status", "PackageStatus", "Status"),
        "package_name": ("Package Name", "PackageName"),
        "benefit_name": ("Benefit Name", "BenefitName"),
    },
    frozenset({"guest_code", "package_status", "package_name", "benefit_name"}),
)
REPORT_SCHEMAS = {s.report: s for s in (VISIT_SCHEMA, INVOICE_SCHEMA, BENEFIT_SCHEMA)}


@dataclass
class BoundExport:
    """An export table, its field-to-header binding and where it came from."""

    df: DataFrame
    schema: ReportSchema
    columns: dict[str, str]
    table_name: str = ""
    passthrough: tuple[str, ...] = field(default=("line_no",))

    def has(self, key: str) -> bool:
        return key in self.columns

    def logical(self, others: bool = False) -> DataFrame:
        """Project to the bound logical fields (absent optional fields stay absent).

        With ``others`` the unbound columns follow, numbered, so that rows can be compared as a whole.
        """
        cols = [F.col(f"`{c}`") for c in self.passthrough if c in self.df.columns]
        cols += [F.col(f"`{phys}`").alias(key) for key, phys in self.columns.items()]
        if others:
            taken = {*self.passthrough, *self.columns.values()}
            unbound = [c for c in self.df.columns if c not in taken]
            cols += [F.col(f"`{c}`").alias(f"other_{n}") for n, c in enumerate(unbound)]
        return self.df.select(*cols)

    def binding_rows(self) -> list[tuple[str, str, str, bool]]:
        return [(self.schema.report, k, v, k not in self.schema.optional) for k, v in self.columns.items()]


def _describe(tables: dict[str, list[str]]) -> str:
    return "; ".join(f"{name}: [{', '.join(cols)}]" for name, cols in tables.items())


def bind_export(
    df: DataFrame, schema: ReportSchema, table_name: str = "", passthrough: tuple[str, ...] = ("line_no",)
) -> BoundExport:
    """Bind one table; fail naming the export and its columns when a required field is unbound.

    ``passthrough`` columns (file order, provenance) are carried unchanged when present.
    """
    bound = schema.bind(df.columns)
    if missing := schema.lacking(bound):
        raise ReportValidationError(
            f"{schema.label}: required field(s) {', '.join(missing)} not found; "
            f"columns of {table_name or 'the table'}: [{', '.join(df.columns)}]"
        )
    return BoundExport(df, schema, bound, table_name, passthrough)


def pick_best_table(candidates: dict[str, DataFrame], schema: ReportSchema) -> BoundExport:
    """Choose, among several tables of one export, the one covering most required fields.

    Candidates are tried in order; a later one wins only with strictly fewer missing
    required fields; the search stops at the first table with none missing.
    Empty tables are skipped (a one-row probe, not a count).  When no table
    covers every required field the error lists the columns of every table.
    """
    best: tuple[str, DataFrame, dict[str, str], int] | None = None
    seen: dict[str, list[str]] = {}
    for name, df in candidates.items():
        seen[name] = list(df.columns)
        bound = schema.bind(df.columns)
        missing = schema.lacking(bound)
        if best is not None and len(missing) >= best[3]:
            continue
        if df.isEmpty():
            continue
        best = (name, df, bound, len(missing))
        if not missing:
            break
    if best is None or best[3] > 0:
        raise ReportValidationError(
            f"{schema.label}: no table has the required field(s) "
            f"{', '.join(schema.lacking({}))}; tables and columns: {_describe(seen)}"
        )
    name, df, bound, _ = best
    return BoundExport(df, schema, bound, name)
