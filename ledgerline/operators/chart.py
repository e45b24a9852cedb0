"""The chart of accounts as data.

A statement is built from *families* of fact columns (matched by name
patterns, each column carrying a sign) and from *lines* that combine guarded
terms.  Everything resolves against a DataFrame schema on the driver and
produces plain ``Column`` expressions, so a user can swap the chart without
touching the jobs.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.guards import add_all_sql, quote


@dataclass(frozen=True)
class Family:
    """Columns matched by ``patterns`` (added) and ``negated`` (subtracted)."""

    patterns: tuple[str, ...]
    negated: tuple[str, ...] = ()

    def columns(self, names: Sequence[str], drop: Iterable[str] = ()) -> list[tuple[str, int]]:
        """``(column, sign)`` pairs in schema order, without columns matched by ``drop``."""
        drop = tuple(drop)
        out = []
        for name in names:
            if any(fnmatch.fnmatchcase(name, d) for d in drop):
                continue
            if any(fnmatch.fnmatchcase(name, p) for p in self.patterns):
                out.append((name, 1))
            elif any(fnmatch.fnmatchcase(name, p) for p in self.negated):
                out.append((name, -1))
        return out

    def row_sql(self, names: Sequence[str], drop: Iterable[str] = ()) -> str:
        """SQL text of the row-wise signed sum as double, NULL terms counting 0."""
        terms = []
        for name, sign in self.columns(names, drop):
            c = f"CAST({quote(name)} AS DOUBLE)"
            terms.append(c if sign > 0 else f"(-{c})")
        return add_all_sql(terms)

    def row_value(self, names: Sequence[str], drop: Iterable[str] = ()) -> Column:
        """Row-wise signed sum as double, NULL terms counting 0."""
        return F.expr(self.row_sql(names, drop))


# Section families of the margin statement: revenue and cost of the three
# business blocks, then operating expense (sections 4.x) and assigned expense
# (sections 5.x).
SECTION_FAMILIES: dict[str, Family] = {
    "revenue_1": Family(
        ("acquirer_commission", "rev_government", "rev_transport_fee", "rev_vending", "rev_campaign_incentive")
    ),
    "cost_1": Family(("fee_*", "auth_cost_mpi", "auth_cost_verified")),
    "revenue_2": Family(
        (
            "rev_txn_data", "rev_pos_active", "rev_cards", "rev_setup", "rev_other", "rev_analytics",
            "rev_fraud", "rev_loans", "rev_topups", "rev_funds_transfer", "rev_closed_brand", "rev_pifo",
        )
    ),
    "cost_2": Family(("pp_fee_*", "cost_topups", "cost_quota", "cost_fleets", "cost_closed_brand")),
    "revenue_3": Family(("oth_rev_*", "dcc_revenue"), negated=("dcc_discount",)),
    "cost_3": Family(("oth_cost_*", "dcc_fee_*", "dcc_provider_cost", "dcc_risk_cost", "aff_*")),
    "operating_expense": Family(("opex_4_*", "portfolio_*", "dep_4_6_*")),
    "assigned_expense": Family(("alloc_5_*",)),
}

# Affiliation (merchant acquisition) costs, zeroed when the switch is off.
AFFILIATION_COLUMNS = ("aff_*",)
# Depreciation, amortisation and the fixed-processing charge left out of the cash view.
CASH_VIEW_EXCLUDED = ("dep_4_6_*", "alloc_5_3_02")

# Card-scheme fees: scheme A and B fixed and variable fees are zeroed on the
# push-payment product VD; the retry fee moved accounts at the end of 2024.
SCHEME_FEES = Family(("fee_*",))
VD_EXEMPT_FEES = ("fee_sa_fix_*", "fee_sa_var_*", "fee_sb_fix_*", "fee_sb_var_*")
RETRY_CUTOFF = 202412
PUSH_PAYMENT_FEES = Family(("pp_fee_*",))

# Tax gross-up: fees are scaled by (1 + rate) / 1.30 when the switch is on.
GROSS_UP_RATE = 0.4035
GROSS_UP_BASE = 1.30


def gross_up_factor(enabled: bool, rate: float = GROSS_UP_RATE) -> float:
    return (1 + rate) / GROSS_UP_BASE if enabled else 1.0


@dataclass(frozen=True)
class StatementOptions:
    """Scenario switches and range of a statement run."""

    lo: int = 202608
    hi: int = 202608
    cash_view: bool = False
    affiliation: bool = True
    gross_up: bool = False
    gross_up_rate: float = GROSS_UP_RATE
    excluded_sources: tuple[str, ...] = ()
    economic_group: str | None = None
    periods: tuple[int, ...] | None = None
    default_segment: str | None = None
    excluded_tax_ids: tuple[str, ...] = ()
    families: dict[str, Family] = field(default_factory=lambda: dict(SECTION_FAMILIES))

    def dropped_columns(self) -> tuple[str, ...]:
        drop: tuple[str, ...] = ()
        if not self.affiliation:
            drop += AFFILIATION_COLUMNS
        if self.cash_view:
            drop += CASH_VIEW_EXCLUDED
        return drop


def section_row_values(names: Sequence[str], options: StatementOptions) -> dict[str, Column]:
    """Row-level value of every section family under the scenario switches."""
    drop = options.dropped_columns()
    return {name: fam.row_value(names, drop) for name, fam in options.families.items()}


def affiliation_row_value(names: Sequence[str]) -> Column:
    return Family(AFFILIATION_COLUMNS).row_value(names)
