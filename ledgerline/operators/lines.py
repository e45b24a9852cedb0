"""Statement lines with product routing, period cut-offs and contra terms.

All lines of one report are conditional sums in a single aggregate over the
fact, grouped by ``(period, source)``: one scan, partial aggregation, one
small shuffle.  Period-dependent formulas sit inside the sum because the
period is a grouping key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.guards import add_all, only_if, total, unless
from ledgerline.functions.keys import is_vas, raw_product_key, repaired_product_key
from ledgerline.operators.profile import long_rows

# The five product revenues that are routed to processing-revenue lines.
PRODUCT_REVENUES = ("rev_txn_data", "rev_pos_active", "rev_cards", "rev_setup", "rev_other")

# Processing-revenue routes by repaired product key.
ROUTES_BY_KEY: dict[str, tuple[str, ...]] = {
    "cryptogram": ("VT-1",),
    "diners_amex": ("VT-4", "VT-6"),
    "fleets": ("VL-1",),
    "p2p": ("VD-0", "VD-1"),
    "loyalty": ("VF-1", "VF-2", "VF-3"),
    "financial": ("VV-1", "VV-2"),
    "lending": ("VP-0", "PS-CP"),
    "processing": ("VT-2", "VT-3", "VT-5"),
    "push_payments": ("VD-3", "VD-4", "VD-5", "VD-6", "VD-7", "MC-4", "VD-9"),
    "giftcards": ("VV-3",),
    "debt_payment": ("VD-8", "VD-2"),
}
# Routes by the raw, unrepaired key.
ROUTES_BY_RAW: dict[str, tuple[str, ...]] = {"topups": ("VL-3",), "correspondent": ("VL-4",)}
# The data route takes every product outside these families, NULL included.
ROUTED_PRODUCT_FAMILIES = ("VD", "VF", "VP", "VT", "VV", "VL", "MC", "PS")

# Period cut-offs of the effective-dated and reclassified lines.
COLLECT_PAY_LEGACY_UNTIL = 202509
COLLECT_PAY_COST_UNTIL = 202606
TOPUP_NEW_FORMULA_FROM = 202600
RETRY_MOVED_AFTER = 202412
HOT_PORTFOLIO_UNTIL = 202512


def product_revenue() -> Column:
    return add_all([F.col(c) for c in PRODUCT_REVENUES])


def route_conditions() -> dict[str, Column]:
    """Route name -> row condition; a row may satisfy several."""
    key = repaired_product_key()
    raw = raw_product_key()
    conds = {name: key.isin(*keys) for name, keys in ROUTES_BY_KEY.items()}
    conds.update({name: raw.isin(*keys) for name, keys in ROUTES_BY_RAW.items()})
    product = F.col("product")
    conds["data"] = product.isNull() | ~product.isin(*ROUTED_PRODUCT_FAMILIES)
    return conds


def route_product_revenue(fact: DataFrame, keys: Sequence[str] = ("period", "source")) -> DataFrame:
    """Revenue per ``keys`` and route, for routes that some row feeds.

    Each route is a conditional sum and a conditional count in one aggregate;
    the narrow result is expanded to one row per route.
    """
    rev = product_revenue()
    conds = route_conditions()
    staged = fact.select(*keys, rev.alias("rev5"), *[c.alias(f"c_{i}") for i, c in enumerate(conds.values())])
    aggs = []
    for i in range(len(conds)):
        aggs.append(F.expr(f"coalesce(sum(CASE WHEN c_{i} THEN rev5 END), 0) AS s_{i}"))
        aggs.append(F.expr(f"count_if(c_{i}) AS n_{i}"))
    sums = staged.groupBy(*keys).agg(*aggs)
    pairs = [(name, f"named_struct('revenue', s_{i}, 'n', n_{i})") for i, name in enumerate(conds)]
    long = sums.selectExpr(*long_rows(keys, pairs, ("route", "v")))
    return long.where(F.col("v.n") > 0).select(*keys, "route", F.col("v.revenue").cast("double").alias("revenue"))


def effective_dated_measures() -> dict[str, Column]:
    """Row-level terms of the four lines whose formula depends on the period."""
    p = F.col("period")
    src = F.col("source")
    raw = raw_product_key()
    collect_pay = (
        F.when(p <= COLLECT_PAY_LEGACY_UNTIL, F.lit(0.0))
        .when(p <= COLLECT_PAY_COST_UNTIL, F.col("collect_pay_cost"))
        .otherwise(F.col("collect_pay_revenue"))
    )
    legacy = only_if(p <= COLLECT_PAY_LEGACY_UNTIL, F.col("collect_pay_legacy"))
    old_rev = add_all(
        [
            F.col("rev_topups"),
            only_if(raw == "VL-3", product_revenue()),
            -only_if(src == "SUB", F.col("cost_topups")),
        ]
    )
    new_rev = add_all(
        [
            only_if(src == "SUB", F.col("topup_rev_sub")),
            only_if(src == "MAIN", add_all([F.col("topup_rev_main"), F.col("topup_rev_sub")])),
        ]
    )
    old_cost = unless((src == "SUB") | (raw == "VV-3"), F.col("cost_topups"))
    new_cost = add_all(
        [
            only_if(src == "SUB", F.col("topup_cost_sub")),
            only_if(src == "MAIN", add_all([F.col("topup_cost_main"), F.col("topup_rev_sub")])),
        ]
    )
    new = p >= TOPUP_NEW_FORMULA_FROM
    return {
        "l_1_1_6": collect_pay,
        "l_1_1_11": legacy,
        "l_2_1_9": F.when(new, new_rev).otherwise(old_rev),
        "l_2_2_6": F.when(new, new_cost).otherwise(old_cost),
    }


def reclassification_measures() -> dict[str, Column]:
    """Amounts that move between lines or stop counting at a period cut-off."""
    p = F.col("period")
    return {
        "retry_sb": only_if(p > RETRY_MOVED_AFTER, F.col("fee_retry_sb")),
        "retry_legacy": only_if(p <= RETRY_MOVED_AFTER, F.col("fee_retry_legacy")),
        "retry_sa": F.col("fee_retry_sa"),
        "portfolio_hot": only_if(
            p <= HOT_PORTFOLIO_UNTIL, add_all([F.col("portfolio_code_hot"), F.col("portfolio_cuc_hot")])
        ),
    }


def contra_measures() -> dict[str, Column]:
    """Negated and netted lines: foreign adjustment, payment to acquirers, DCC discount."""
    adjust = add_all([F.col(f"foreign_adj_{i}") for i in range(1, 5)])
    sub_not_vas = (F.col("source") == "SUB") & ~is_vas("business_line")
    netted = add_all([F.col("acquirer_commission"), -F.col("total_commission")])
    return {
        "l_1_1_5": -unless(F.col("product") == "VD", adjust),
        "l_1_1_7": only_if(sub_not_vas, netted),
        "l_3_1_5_2": -F.col("dcc_discount"),
    }


def line_totals(
    fact: DataFrame, measures: Mapping[str, Column], types: Mapping[str, str], keys: Sequence[str] = ("period", "source")
) -> DataFrame:
    """Sum each row-level line term per ``keys`` with NULL as 0, cast to its output type."""
    staged = fact.select(*keys, *[m.alias(n) for n, m in measures.items()])
    sums = staged.groupBy(*keys).agg(*[total(F.col(n)).alias(n) for n in measures])
    return sums.select(*keys, *[F.col(n).cast(types[n]).alias(n) for n in measures])
