"""Profile jobs: long per-merchant totals of the fact's measures and their checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import profile as P
from ledgerline.operators.filters import filter_sources
from ledgerline.sources.tables import read_fact, scan_period

LOG = logging.getLogger(__name__)

# Request list of the selected-measure profile: names as people type them.
DEFAULT_REQUEST = (
    "Volume",
    "total-commission",
    "ACQUIRER COMMISSION",
    "fee_sa_var_01",
    "Fee SB Ticket 01",
    "comm 01",
    "card_share_rate",
    "source",
    "nope",
)

# The twenty commission measures of the per-period commission profile.
COMMISSION_MEASURES = ("total_commission", "acquirer_commission", *[f"comm_{i:02d}" for i in range(1, 19)])

# Merchants shown side by side in the pivoted profile.
PIVOT_MERCHANTS = (300000000, 300000001, 300000002)

# Merchants whose totals are compared with another system.
COMPARED_MERCHANTS = (300000000, 300000002, 500000017, 999999999)


def profile_all_measures(
    spark: SparkSession,
    base: str,
    period: int | None = 202608,
    excluded_sources: Sequence[str] = ("SUB",),
    min_abs: float = 0,
    ordered: bool = False,
) -> DataFrame:
    """Long per-merchant totals of every numeric measure of one month (all when None), sorted on request."""
    fact = read_fact(spark, base)
    options = P.ProfileOptions(period=period, excluded_sources=tuple(excluded_sources), min_abs=min_abs, ordered=ordered)
    return P.profile(fact, P.discover_measures(fact), options)


def profile_for_merchants(
    spark: SparkSession,
    base: str,
    merchants: Sequence[int] | None = COMPARED_MERCHANTS,
    period: int | None = 202608,
    ordered: bool = False,
) -> DataFrame:
    """Long totals of every numeric measure for the listed merchants (all when the list is empty or None).

    Codes are compared as numbers, so padded codes belong to their merchant.
    """
    fact = read_fact(spark, base)
    options = P.ProfileOptions(period=period, merchants=tuple(merchants or ()), ordered=ordered)
    return P.profile(fact, P.discover_measures(fact), options)


def profile_selected_measures(
    spark: SparkSession, base: str, requested: Sequence[str] = DEFAULT_REQUEST, period: int | None = 202608, ordered: bool = False
) -> DataFrame:
    """Long per-merchant totals for loosely named measures; fails when none resolves.

    Requested names that resolve to nothing are reported as a warning, each
    as ``missing`` or ``not_numeric``; ``resolve_measures_report`` gives the
    same report as a table.
    """
    fact = read_fact(spark, base)
    unresolved = P.unresolved_requests(fact, requested)
    if unresolved:
        LOG.warning("requested measures not profiled: %s", ", ".join(f"{n} ({why})" for n, why in unresolved))
    measures = P.resolve_measures(fact, requested)
    return P.profile(fact, measures, P.ProfileOptions(period=period, ordered=ordered))


def resolve_measures_report(
    spark: SparkSession, base: str, requested: Sequence[str] = DEFAULT_REQUEST
) -> DataFrame:
    """How each requested name resolved: to which measures, or why not."""
    return P.measure_resolution(spark, read_fact(spark, base), requested)


def profile_with_sponsored_key(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """The full profile with the facilitator's rows credited to its sponsored sub-merchants."""
    fact = read_fact(spark, base)
    return P.profile(fact, P.discover_measures(fact), P.ProfileOptions(period=period, sponsored_key=True))


def profile_period_totals(
    spark: SparkSession, base: str, measures: Sequence[str] = COMMISSION_MEASURES
) -> DataFrame:
    """Long totals per month of the commission measures, without a merchant breakdown."""
    fact = read_fact(spark, base)
    rows = filter_sources(fact, ["SUB"], exclude=True)
    totals = P.wide_totals(rows, ["period"], measures)
    return P.unpivot_measures(totals, ["period"], measures, 0)


def profile_size(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """Dry run sizing of the full profile: merchants x measures."""
    fact = read_fact(spark, base)
    rows = P.profile_rows(fact, P.ProfileOptions(period=period))
    return P.profile_size(rows, P.discover_measures(fact))


def measure_audit(spark: SparkSession, base: str, period: int | None = 202608) -> DataFrame:
    """Every profiled measure with its position, type and populated-row counts."""
    fact = read_fact(spark, base)
    rows = filter_sources(scan_period(fact, period), ["SUB"], exclude=True)
    return P.measure_audit(spark, rows, P.discover_measures(fact), fact)


def first_n_merchants(spark: SparkSession, base: str, n: int = 500, period: int | None = 202608) -> DataFrame:
    """Trial profile of the first ``n`` merchant-period groups by ascending merchant."""
    fact = read_fact(spark, base)
    return P.first_n_merchants(fact, P.discover_measures(fact), n, P.ProfileOptions(period=period))


def pivot_profile(
    spark: SparkSession, base: str, merchants: Sequence[int] = PIVOT_MERCHANTS, period: int | None = 202608
) -> DataFrame:
    """Measures as rows and the listed merchants as columns, gaps as 0.

    The merchant filter is applied to the fact rows before the totals, so
    only those merchants are aggregated.
    """
    fact = read_fact(spark, base)
    options = P.ProfileOptions(period=period, merchants=tuple(merchants))
    rows = P.profile_rows(fact, options)
    long = P.long_totals(rows, ["period", "merchant"], P.discover_measures(fact), options.min_abs)
    return P.pivot_profile(long, merchants)


def profile_month_over_month(
    spark: SparkSession, base: str, first: int = 202302, last: int = 202608, tolerance: float = 0.01
) -> DataFrame:
    """Merchant measures whose monthly total moved by more than ``tolerance``.

    The months of a merchant are lined up while its totals are still one row per month; only then are they
    expanded to measures.  So each total is shuffled once more, without its name and keys.
    """
    fact = read_fact(spark, base)
    rows = P.profile_rows(fact, P.ProfileOptions(period=None)).where(F.col("merchant").isNotNull())
    parts = [
        P.unpivot_months(P.adjoining_months(P.wide_totals(rows, ["period", "merchant"], chunk), chunk), chunk)
        for chunk in P.measure_chunks(fact, P.discover_measures(fact))
    ]
    paired = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("period").between(first, last))
    change = (F.coalesce(F.col("value"), F.lit(0)) - F.coalesce(F.col("previous_value"), F.lit(0))).cast(
        P.PROFILE_VALUE
    )
    out = paired.withColumn("change", change).where(F.abs(F.col("change")) > F.lit(tolerance))
    return out.select(
        "period", "merchant", "measure",
        F.col("previous_value").cast(P.PROFILE_VALUE).alias("previous_value"),
        F.col("value").cast(P.PROFILE_VALUE).alias("value"),
        "change",
    )
