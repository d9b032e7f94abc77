"""DuckDB statements restating the report queries, used to test the Spark jobs.

``shared.sql`` holds the common table expressions (cleaned cells, best visits,
scoped invoices, totals, decisions, lists and counters); each ``<query>.sql``
holds the final select of one query.  A statement is ``WITH <shared> <select>``
over the exports registered as views under their table names.  A select that runs on other
exports says so: ``__WITH_EAST__`` stands for the shared expressions over the east branch's tables.
"""

from __future__ import annotations

import re
from importlib import resources

# Unicode white space in RE2 syntax: the characters Python's str.strip() removes.
WHITE_SPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Whole-cell words that spreadsheet readers take for missing values.
NA_WORDS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

# The exports behind a report run under the logical names of their columns; NA(x) is x without such words.
EXPORTS = {
    "cleaned": {
        "guest_visits": "SELECT line_no, location_code, NA(guest_code) AS guest_code, NA(last_visit_date) AS last_visit_date, NA(phone) AS phone FROM guest_visits",
        "package_invoices": """SELECT line_no, NA(guest_code) AS guest_code, NA(invoice_no) AS invoice_no, NA(package_name) AS package_name,
            NA(package_start_date) AS package_start_date, NA(status) AS status FROM package_invoices""",
        "benefit_lines": """SELECT line_no, NA(guest_code) AS guest_code, NA(invoice_no) AS invoice_no, NA(package_name) AS package_name,
            NA(benefit_name) AS benefit_name, NA(balance_qty) AS balance_qty, NA(package_status) AS package_status FROM benefit_lines""",
    },
    "east": {
        "guest_visits": """SELECT line_no, 'L041' AS location_code, NA(UserCode) AS guest_code, NA(Last_Visit) AS last_visit_date, NA(Phone_No) AS phone
            FROM east_visits WHERE coalesce(NA(UserCode), NA(Last_Visit), NA(Phone_No)) IS NOT NULL""",
        "package_invoices": """SELECT line_no, NA(guest) AS guest_code, NA(Invoice_No) AS invoice_no, NA(PackageName) AS package_name,
            NA(Package_Creation_Date) AS package_start_date, NA(Package_Status) AS status, NA(Sold_By) AS sold_by FROM east_invoices
            WHERE coalesce(NA(guest), NA(Invoice_No), NA(PackageName), NA(Package_Creation_Date), NA(Package_Status), NA(Sold_By)) IS NOT NULL""",
        "benefit_lines": """SELECT line_no, NA(L041_guest) AS guest_code, NA(Invoice_No) AS invoice_no, NA(Package_Name) AS package_name,
            NA(Benefit_Name) AS benefit_name, NA(Balance_Sessions) AS balance_qty, NA(Package_Status) AS package_status FROM east_benefits
            WHERE coalesce(NA(L041_guest), NA(Invoice_No), NA(Package_Name), NA(Benefit_Name), NA(Balance_Sessions), NA(Package_Status)) IS NOT NULL""",
    },
    "west": {
        "guest_visits": """SELECT line_no, 'L042' AS location_code, NA(Guest_Code) AS guest_code, NA(lastvisit) AS last_visit_date, NA(Mobile_Number) AS phone
            FROM west_visits WHERE coalesce(NA(Guest_Code), NA(lastvisit), NA(Mobile_Number)) IS NOT NULL""",
        "package_invoices": """SELECT line_no, NA(UserCode) AS guest_code, NA(package_invoice_no) AS invoice_no, NA(Package_Name) AS package_name,
            NA(Start_Date) AS package_start_date, CAST(NULL AS VARCHAR) AS status, NA(Sold_By) AS sold_by FROM west_invoices
            WHERE coalesce(NA(UserCode), NA(package_invoice_no), NA(Package_Name), NA(Start_Date), NA(Sold_By)) IS NOT NULL""",
        "benefit_lines": """SELECT line_no, CAST(NULL AS VARCHAR) AS guest_code, NA(Invoice_Number) AS invoice_no, CAST(NULL AS VARCHAR) AS package_name,
            CAST(NULL AS VARCHAR) AS benefit_name, NA(Balance) AS balance_qty, NA(Status) AS package_status FROM west_benefits
            WHERE coalesce(NA(Invoice_Number), NA(Balance), NA(Status)) IS NOT NULL""",
    },
}
CATEGORIES = "SELECT line_no, NA(service_name) AS service_name, NA(treatment_type) AS treatment_type FROM service_categories"

# How benefits find their invoices: by guest and number, or by the number alone.
MATCHING = {"west": "io"}


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def _body(name: str) -> str:
    return "\n".join(line for line in _text(f"{name}.sql").splitlines() if not line.startswith("--"))


def _shared(exports: str | None = None) -> str:
    """``WITH`` and the shared expressions, over the tables as stored or over one of EXPORTS."""
    sources = {**EXPORTS[exports], "service_categories": CATEGORIES} if exports else {}
    tables = "|".join(["guest_visits", "package_invoices", "benefit_lines", "service_categories"])
    from_source = lambda m: f"FROM ({sources[m[1]]})" if m[1] in sources else m[0]
    sql = re.sub(rf"FROM ({tables})\b", from_source, _body("shared"))
    sql = re.sub(r"\bNA\((\w+)\)", rf"CASE WHEN \1 NOT IN {NA_WORDS} THEN \1 END", sql)
    return "WITH " + sql.replace("__MATCHING__", MATCHING.get(exports, "gi"))


def statement(query: str, today: str = "2026-07-10 00:00:00", threshold: int = 60) -> str:
    """Full DuckDB statement of one query for the given clock and threshold."""
    body = _body(query)
    sql = re.sub("__WITH_([A-Z]+)__", lambda m: _shared(m[1].lower()), body) if "__WITH_" in body else f"{_shared()}\n{body}"
    return (
        sql.replace("__WS__", WHITE_SPACE_CLASS)
        .replace("__TODAY__", f"TIMESTAMP '{today}'")
        .replace("__THRESHOLD__", str(int(threshold)))
    )


def oracle_statements() -> dict[str, str]:
    """Every query that has a DuckDB statement, by query name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "shared.sql"
    )
    return {name: statement(name) for name in names}
