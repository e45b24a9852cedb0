"""Statement aggregation: guarded sums, segment attachment and the margin cascade.

Plan shape (one fact scan):

1. scan the requested months (the period filter reaches Parquet) and project
   the keys plus one row-level value per requested measure, every guard
   evaluated on raw row attributes;
2. aggregate to the merchant-month grain ``(period, source, code_key,
   tax_key)``.  Partial aggregation runs map-side, so a merchant that holds a
   third of all rows, or the shared NULL key of junk codes, collapses to a few
   rows before anything is shuffled;
3. attach segments to that much smaller relation with the two lookups;
4. aggregate to the report grain and derive margins by column arithmetic.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.guards import add_all, add_all_sql, only_if, quote, unless
from ledgerline.functions.keys import FACILITATOR_TAX_ID, is_vas, numeric_key, sponsored_merchant_text
from ledgerline.operators.chart import (
    PUSH_PAYMENT_FEES,
    RETRY_CUTOFF,
    SCHEME_FEES,
    VD_EXEMPT_FEES,
    StatementOptions,
    affiliation_row_value,
    gross_up_factor,
    section_row_values,
)
from ledgerline.operators.filters import filter_economic_group, filter_sources
from ledgerline.operators.segments import attach_segments, segment_lookups
from ledgerline.sources.tables import scan_period_range

MERCHANT_MONTH = ["period", "source", "code_key", "tax_key"]
REPORT_GRAIN = ["period", "source", "segment"]


def statement_rows(fact: DataFrame, options: StatementOptions) -> DataFrame:
    """Fact rows of the statement's months and sources."""
    rows = scan_period_range(fact, options.lo, options.hi)
    if options.periods is not None:
        rows = rows.where(F.col("period").isin(*options.periods))
    if options.excluded_tax_ids:
        tax = F.col("tax_id")
        rows = rows.where(tax.isNull() | ~tax.isin(*options.excluded_tax_ids))
    return filter_sources(rows, options.excluded_sources, exclude=True)


def guarded_sums(
    fact: DataFrame,
    segments: DataFrame,
    measures: Mapping[str, Column],
    options: StatementOptions,
    group_by: Sequence[str] = REPORT_GRAIN,
    credit_sponsored: bool = False,
) -> DataFrame:
    """Sum row-level ``measures`` (NULL as 0) per ``group_by`` with segments attached.

    ``group_by`` may use ``code_key``, ``tax_key`` and any column that
    ``attach_segments`` adds (``segment``, ``economic_group``, ``code_segment``,
    ``tax_segment``).  Every fact row counts once, repeats included.  With
    ``credit_sponsored`` the facilitator's rows take the code, and so the
    segment, of the sub-merchant.
    """
    rows = statement_rows(fact, options)
    merchant = sponsored_merchant_text() if credit_sponsored else "merchant_code"
    keyed = rows.select(
        "period",
        "source",
        numeric_key(merchant).alias("code_key"),
        numeric_key("tax_id").alias("tax_key"),
        *[expr.alias(name) for name, expr in measures.items()],
    )
    merchant_month = keyed.groupBy(*MERCHANT_MONTH).agg(
        *[F.expr(f"sum({quote(n)}) AS {quote(n)}") for n in measures]
    )
    by_code, by_tax = segment_lookups(segments)
    attached = attach_segments(merchant_month, by_code, by_tax, default_segment=options.default_segment)
    attached = filter_economic_group(attached, options.economic_group)
    return attached.groupBy(*group_by).agg(
        *[F.expr(f"coalesce(sum({quote(n)}), 0) AS {quote(n)}") for n in measures]
    )


def margin_cascade(df: DataFrame) -> DataFrame:
    """Block, gross, contribution and direct margins from the section totals."""
    m1 = F.col("revenue_1") - F.col("cost_1")
    m2 = F.col("revenue_2") - F.col("cost_2")
    m3 = F.col("revenue_3") - F.col("cost_3")
    gross = m1 + m2 + m3
    contribution = gross - F.col("operating_expense")
    direct = contribution - F.col("assigned_expense")
    return df.withColumns(
        {
            "margin_1": m1,
            "margin_2": m2,
            "margin_3": m3,
            "gross_margin": gross,
            "contribution_margin": contribution,
            "direct_margin": direct,
        }
    )


MARGIN_COLUMNS = [
    "margin_1",
    "margin_2",
    "margin_3",
    "gross_margin",
    "operating_expense",
    "contribution_margin",
    "assigned_expense",
    "direct_margin",
]


def segment_margins(
    fact: DataFrame,
    segments: DataFrame,
    options: StatementOptions = StatementOptions(),
    group_by: Sequence[str] = REPORT_GRAIN,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Section totals and the margin cascade per ``group_by``."""
    measures = dict(section_row_values(fact.columns, options))
    measures.update(extra or {})
    sums = guarded_sums(fact, segments, measures, options, group_by)
    return margin_cascade(sums)


def margins_ex_affiliation(margins: DataFrame, affiliation: str = "affiliation") -> DataFrame:
    """The three margins with the affiliation costs added back."""
    a = F.col(affiliation)
    return margins.withColumns(
        {
            "gross_ex_affiliation": F.col("gross_margin") + a,
            "contribution_ex_affiliation": F.col("contribution_margin") + a,
            "direct_ex_affiliation": F.col("direct_margin") + a,
        }
    )


def affiliation_measure(fact: DataFrame) -> dict[str, Column]:
    return {"affiliation": affiliation_row_value(fact.columns)}


# -- KPIs -----------------------------------------------------------------

def _flags(facilitator_tax_id: str = FACILITATOR_TAX_ID) -> dict[str, Column]:
    src = F.col("source")
    return {
        "sub": src == "SUB",
        "not_sub": src != "SUB",
        "vas": is_vas("business_line"),
        "fac": F.col("tax_id") == facilitator_tax_id,
    }


def source_kpi_measures(facilitator_tax_id: str = FACILITATOR_TAX_ID) -> dict[str, Column]:
    """Row-level terms of the main, secondary-brand and combined KPIs."""
    f = _flags(facilitator_tax_id)
    sub_not_vas = f["sub"] & ~f["vas"]
    out: dict[str, Column] = {}
    for x in ("volume", "txns", "total_commission", "acquirer_commission"):
        out[f"{x}_main"] = only_if(f["not_sub"], F.col(x))
        out[f"{x}_sub"] = only_if(sub_not_vas, F.col(x))
    for x in ("volume", "txns"):
        out[f"{x}_main_not_fac"] = only_if(~f["fac"] & f["not_sub"], F.col(x))
    out["acquirer_commission_sub_for_total"] = only_if(sub_not_vas, F.col("acquirer_commission"))
    return out


def combine_source_kpis(df: DataFrame) -> DataFrame:
    """Combined KPIs; the combined total commission adds the SUB acquirer commission."""
    return df.withColumns(
        {
            "volume_combined": F.col("volume_main_not_fac") + F.col("volume_sub"),
            "txns_combined": F.col("txns_main_not_fac") + F.col("txns_sub"),
            "total_commission_combined": F.col("total_commission_main")
            + F.col("acquirer_commission_sub_for_total"),
            "acquirer_commission_combined": F.col("acquirer_commission_main") + F.col("acquirer_commission_sub"),
        }
    )


def activity_kpi_measures(facilitator_tax_id: str = FACILITATOR_TAX_ID) -> dict[str, Column]:
    """Value-added-service activity, billable terminals, SAS counts and counters.

    Status counters and the row count leave out only the facilitator's rows of
    a known non-SUB source; unknown tax id or source keeps the row.
    """
    f = _flags(facilitator_tax_id)
    sub_vas = f["sub"] & f["vas"]
    drop = f["fac"] & f["not_sub"]
    return {
        "vas_txns_total": add_all([F.col("vas_txns"), only_if(sub_vas, F.col("txns"))]),
        "vas_volume_total": add_all([F.col("vas_volume"), only_if(sub_vas, F.col("volume"))]),
        "pos_billable": F.col("pos_billable").cast("bigint"),
        "sas_post_txns": F.col("sas_post_txns"),
        "sas_pre_txns": F.col("sas_pre_txns"),
        "movement": unless(drop, F.col("movement").cast("bigint")),
        "status": unless(drop, F.col("status").cast("bigint")),
        "codes": unless(drop, F.lit(1).cast("bigint")),
    }


# -- Scheme fees ------------------------------------------------------------

def scheme_fee_measures(names: Sequence[str], retry_cutoff: int = RETRY_CUTOFF) -> dict[str, Column]:
    """Row-level acquiring (card-scheme) fees and push-payment fees.

    Fixed and variable scheme fees count 0 on product ``VD`` (a NULL product
    is not ``VD``); the scheme B retry fee counts after the cut-off and the
    legacy retry account up to it.
    """
    terms = []
    for name, _ in SCHEME_FEES.columns(names):
        c = f"CAST({quote(name)} AS DOUBLE)"
        if any(_matches(name, p) for p in VD_EXEMPT_FEES):
            c = f"CASE WHEN product = 'VD' THEN NULL ELSE {c} END"
        elif name == "fee_retry_sb":
            c = f"CASE WHEN period > {int(retry_cutoff)} THEN {c} END"
        elif name == "fee_retry_legacy":
            c = f"CASE WHEN period <= {int(retry_cutoff)} THEN {c} END"
        terms.append(c)
    return {"acquiring_fees": F.expr(add_all_sql(terms)), "push_fees": PUSH_PAYMENT_FEES.row_value(names)}


def _matches(name: str, pattern: str) -> bool:
    return fnmatch.fnmatchcase(name, pattern)


def tax_gross_up(df: DataFrame, columns: Sequence[str], enabled: bool, rate: float | None = None) -> DataFrame:
    """Scale fee totals by the gross-up factor (a constant Catalyst folds)."""
    factor = gross_up_factor(enabled) if rate is None else gross_up_factor(enabled, rate)
    if factor == 1.0:
        return df
    return df.withColumns({c: F.col(c) * F.lit(factor) for c in columns})


# -- Signs ------------------------------------------------------------------

def sign_of(value: Column) -> Column:
    """-1, 0 or 1 for the value rounded to 2 decimals."""
    return F.signum(F.round(value, 2)).cast("int")


def order_result(df: DataFrame, keys: Sequence[str], enabled: bool = True) -> DataFrame:
    """Ascending order on ``keys`` with NULLs first; a no-op when disabled."""
    if not enabled:
        return df
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
