"""The lapse report as one lazily built plan over the exports.

``LapseReport`` wires the cleaning, matching, rule and rollup operators into the
outputs of one run.  Every attribute is a lazy DataFrame built once and shared,
so the lists, rollups and counters of a run read the same cleaned inputs; with
``persist=True`` the invoice-grain decision and the expanded lists are kept
(memory and disk) for runs that write many outputs, and with
``checkpoint=True`` they are written once as compressed tables in the session's
checkpoint folder, which also cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions import clean_code, name_key
from lapsewatch.operators import benefits as ben
from lapsewatch.operators import categories as cat
from lapsewatch.operators import expand as exp
from lapsewatch.operators import invoices as inv
from lapsewatch.operators import rollups as rol
from lapsewatch.operators import status as st
from lapsewatch.operators import visits as vis
from lapsewatch.operators.keys import WHOLE_KEY_ROWS, LargeKeys, invoice_key, large_keys
from lapsewatch.params import KeyMode, ReportParams
from lapsewatch.session import materialise


def choose_key_mode(benefit_columns: Sequence[str], invoice_columns: Sequence[str]) -> KeyMode:
    """Strongest key the exports allow: guest+invoice, else invoice+package name, else invoice."""
    if "guest_code" in benefit_columns:
        return KeyMode.GUEST_INVOICE
    if "package_name" in benefit_columns and "package_name" in invoice_columns:
        return KeyMode.INVOICE_PACKAGE
    return KeyMode.INVOICE


class LapseReport:
    """All outputs of one report run over logical (bound) export DataFrames.

    ``visits``: line_no, guest_code, last_visit_date[, phone, location_code].
    ``invoices``: line_no, guest_code, invoice_no[, package_name], package_start_date[, status].
    ``benefits``: line_no[, guest_code], invoice_no, balance_qty[, package_status,
    package_name, benefit_name].  ``categories``: line_no, service_name, treatment_type.
    ``scope`` names visit columns that split the run (e.g. ``location_code`` runs
    every location's report at once, each scoped by its own visit rows).
    """

    def __init__(
        self,
        visits: DataFrame,
        invoices: DataFrame,
        benefits: DataFrame,
        categories: DataFrame | None = None,
        params: ReportParams | None = None,
        key_mode: KeyMode | None = None,
        scope: Sequence[str] = (),
        persist: bool = False,
        checkpoint: bool = False,
        whole_key_rows: int = WHOLE_KEY_ROWS,
    ) -> None:
        self.raw_visits = visits
        self.raw_invoices = invoices
        self.raw_benefits = benefits
        self.raw_categories = categories
        self.params = params or ReportParams()
        self.key_mode = key_mode or choose_key_mode(benefits.columns, invoices.columns)
        self.scope = tuple(scope)
        self.persist = persist
        self.checkpoint = checkpoint
        self.whole_key_rows = whole_key_rows
        self._persisted: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.checkpoint:
            return materialise(df, "report-rows")
        if self.persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return df

    def release(self) -> None:
        """Drop the persisted intermediates of this run."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # ---- keys too large for one task -----------------------------------------
    @cached_property
    def large_buyers(self) -> LargeKeys:
        """Guests with very many invoices."""
        guests = self.raw_invoices.select(clean_code("guest_code").alias("guest_code"))
        return large_keys(guests, ["guest_code"], whole_rows=self.whole_key_rows)[0]

    @cached_property
    def _large_line_keys(self) -> list[LargeKeys]:
        lines = self.raw_benefits
        columns = {"guest_code": lambda: clean_code("guest_code"), "inv_key": lambda: invoice_key("invoice_no"), "name_key": lambda: name_key("package_name")}
        keys = [ben.benefit_keys(self.key_mode)] + [["guest_code"]] * ("guest_code" in lines.columns)
        return large_keys(lines.select(*(columns[c]().alias(c) for c in dict.fromkeys(sum(keys, [])))), *keys, whole_rows=self.whole_key_rows)

    @property
    def large_packages(self) -> LargeKeys:
        """Keys that match very many benefit lines to invoices."""
        return self._large_line_keys[0]

    @property
    def large_guests(self) -> LargeKeys:
        """Guests with very many rows in the lists."""
        return reduce(LargeKeys.with_those_of, self._large_line_keys[1:], self.large_buyers)

    # ---- visits -------------------------------------------------------------
    @cached_property
    def visit_rows(self) -> DataFrame:
        return vis.clean_visit_rows(self.raw_visits)

    @cached_property
    def visits_by_guest(self) -> DataFrame:
        """Best visit and number of rows per guest, computed once in runs that checkpoint."""
        return self._keep(vis.visits_by_guest(self.visit_rows, self.params.today, self.scope))

    @property
    def visit_counts(self) -> DataFrame:
        """The visit export's counters, one row."""
        return vis.visit_counts(self.visits_by_guest) if self.checkpoint and not self.scope else vis.visit_quality_counts(self.visit_rows)

    @cached_property
    def best_visits(self) -> DataFrame:
        if self.checkpoint:
            return self.visits_by_guest.where(F.col("guest_code").isNotNull()).select(*self.scope, "guest_code", "best.*")
        return vis.best_visit_per_guest(self.visit_rows, self.params.today, self.scope)

    # ---- invoices -----------------------------------------------------------
    @cached_property
    def invoice_rows(self) -> DataFrame:
        return inv.clean_invoice_rows(self.raw_invoices)

    @cached_property
    def scoped_invoices(self) -> DataFrame:
        return inv.scope_invoices(self.invoice_rows, self.best_visits, self.params, self.scope, self.large_buyers)

    @cached_property
    def clean_invoices(self) -> DataFrame:
        # A materialised decision already holds every scoped invoice row.
        source = self.decided if self.checkpoint else self.scoped_invoices
        return source.select(
            *self.scope,
            "line_no",
            "guest_code",
            "invoice_no",
            "package_name",
            "package_start_date",
            "status",
            "package_year_bucket",
        )

    # ---- benefits -----------------------------------------------------------
    @cached_property
    def benefit_lines(self) -> DataFrame:
        return ben.clean_benefit_lines(self.raw_benefits, use_guest=self.key_mode is KeyMode.GUEST_INVOICE)

    @cached_property
    def match_totals(self) -> DataFrame:
        return ben.totals_for_matching(self.benefit_lines, self.key_mode)

    # ---- decision -------------------------------------------------------------
    def _decide(self, totals: DataFrame) -> DataFrame:
        if self.checkpoint:
            # Kept invoices lie by the totals' key already, which saves a shuffle.
            grain = st.attach_totals(inv.kept_invoices(self.invoice_rows), totals, self.key_mode)
            grain = inv.scope_kept_invoices(grain, self.best_visits, self.params, self.scope, self.large_buyers)
        else:
            # Rows that are counted right away stay spread by the full key, not by guest alone.
            grain = st.attach_totals(self.scoped_invoices, totals, self.key_mode)
        return st.decide(grain, self.params)

    @cached_property
    def decided(self) -> DataFrame:
        """Scoped invoice grain with totals and every rule column (internal columns kept)."""
        if self.checkpoint and self.raw_categories is not None:
            return self.summarised  # one table serves the lists and everything that counts invoices
        return self._keep(self._decide(self.match_totals))

    @cached_property
    def invoice_status(self) -> DataFrame:
        return st.status_columns(self.decided, self.scope)

    @cached_property
    def inactive_decided(self) -> DataFrame:
        return self.decided.where(F.col("match_reason").isNotNull())

    @cached_property
    def inactivity_invoices(self) -> DataFrame:
        return st.status_columns(self.inactive_decided, self.scope)

    # ---- categories and expansion --------------------------------------------
    @cached_property
    def category_dim(self) -> DataFrame:
        if self.raw_categories is None:
            raise ValueError("this run has no category table")
        return cat.service_category_dim(self.raw_categories)

    def _expanded(self, rows: DataFrame) -> DataFrame:
        lines = self.benefit_lines
        if "benefit_name" not in self.raw_benefits.columns:
            # Lines without names tell nothing apart; each invoice stands once, without line detail.
            rows, lines = rows.withColumn("benefit_lines", F.lit(0).cast("long")), lines.limit(0)
        return exp.expand_to_lines(rows, lines, self.key_mode, self.category_dim, self.large_packages)

    @property
    def inactive_expanded(self) -> DataFrame:
        """Benefit lines of the inactivity list with their categories, without summaries."""
        return self._expanded(self.inactive_decided)

    @cached_property
    def summarised(self) -> DataFrame:
        """The decided invoices with both category summaries of their guest: over all packages and over those on the inactivity list."""
        lines = cat.attach_category(self.benefit_lines, self.category_dim)
        rows = self._decide(ben.totals_for_matching(lines, self.key_mode))
        if self.large_guests.pieces:
            rows = self._keep(rows)  # read twice
        return self._keep(exp.with_summary(rows, self.key_mode, self.scope, self.large_guests))

    @property
    def full_category_summary(self) -> DataFrame:
        """Categories of each guest over all packages."""
        return self.summarised.select(*self.scope, "guest_code", "categories", "summary").distinct()

    @cached_property
    def full_rows(self) -> DataFrame:
        """The full list with the invoice's ``line_no`` and the guest's ``inactive_summary``."""
        return self._keep(self._expanded(self.summarised).select(*self.scope, "line_no", *exp.LIST_COLUMNS, "inactive_summary"))

    @staticmethod
    def _inactive(rows: DataFrame) -> DataFrame:
        """Those of ``rows`` that are on the inactivity list, with its summary."""
        return rows.where(F.col("match_reason").isNotNull()).withColumn("summary", F.col("inactive_summary"))

    @cached_property
    def inactive_rows(self) -> DataFrame:
        """The inactivity list with the invoice's ``line_no``."""
        return self._inactive(self.full_rows)

    @cached_property
    def full_list(self) -> DataFrame:
        return exp.list_columns(self.full_rows, self.scope)

    @cached_property
    def inactivity_list(self) -> DataFrame:
        return exp.list_columns(self.inactive_rows, self.scope)

    # ---- rollups ------------------------------------------------------------
    @cached_property
    def guest_summary_full(self) -> DataFrame:
        return rol.guest_summary(self.summarised, self.scope)

    @cached_property
    def guest_summary_inactive(self) -> DataFrame:
        return rol.guest_summary(self._inactive(self.summarised), self.scope)

    @cached_property
    def full_benefit_list(self) -> DataFrame:
        return rol.invoice_level_list(self.summarised, self.scope)

    @cached_property
    def full_benefit_list_inactive(self) -> DataFrame:
        return rol.invoice_level_list(self._inactive(self.summarised), self.scope)

    @cached_property
    def dated_status_pivot_full(self) -> DataFrame:
        return rol.dated_status_pivot(self.decided, self.params)

    @cached_property
    def dated_status_pivot_inactive(self) -> DataFrame:
        return rol.dated_status_pivot(self.inactive_decided, self.params)
