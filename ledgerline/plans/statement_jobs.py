"""Statement jobs: segment margins, KPIs, signs and scheme-fee reports.

Each job takes a Spark session and the folder holding the tables, plus
keyword parameters with the business defaults, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import FACILITATOR_TAX_ID, month_index, numeric_key
from ledgerline.operators.chart import SECTION_FAMILIES, StatementOptions
from ledgerline.operators.segments import assign_segment as assign_segment_rows
from ledgerline.operators.segments import dedupe_dimension
from ledgerline.operators.statement import (
    MARGIN_COLUMNS,
    REPORT_GRAIN,
    activity_kpi_measures,
    affiliation_measure,
    combine_source_kpis,
    guarded_sums,
    margins_ex_affiliation,
    order_result,
    scheme_fee_measures,
    segment_margins,
    sign_of,
    source_kpi_measures,
    tax_gross_up,
)
from ledgerline.sources.tables import read_fact, read_segments

DEC2 = "decimal(38,2)"


def _margin_output(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in MARGIN_COLUMNS])


def segment_lookup_by_code(spark: SparkSession, base: str) -> DataFrame:
    """One segment and economic group per merchant-code key (dimension source 'N')."""
    return dedupe_dimension(read_segments(spark, base), "merchant_code")


def segment_lookup_by_tax(spark: SparkSession, base: str) -> DataFrame:
    """One segment and economic group per tax-id key (dimension source 'N')."""
    return dedupe_dimension(read_segments(spark, base), "tax_id")


def assign_segment(spark: SparkSession, base: str) -> DataFrame:
    """Every fact row with its keys and the segments found by code and by tax id."""
    rows = assign_segment_rows(read_fact(spark, base), read_segments(spark, base))
    return rows.select(
        "period", "source", "merchant_code", "tax_id", "product", "subproduct",
        "code_key", "tax_key", "code_segment", "tax_segment", "segment", "economic_group",
    )


def margin_by_segment(
    spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608, **switches
) -> DataFrame:
    """Block, gross, contribution and direct margins per period, source and segment."""
    options = StatementOptions(lo=lo, hi=hi, **switches)
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    return _margin_output(segment_margins(fact, segments, options), REPORT_GRAIN)


def margin_by_segment_cash_view(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Segment margins without depreciation, amortisation and the fixed telecom charge."""
    return margin_by_segment(spark, base, lo, hi, cash_view=True)


def margin_by_segment_no_affiliation(
    spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608
) -> DataFrame:
    """Segment margins with the affiliation (merchant acquisition) costs switched off."""
    return margin_by_segment(spark, base, lo, hi, affiliation=False)


def margins_with_affiliation_added_back(
    spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608
) -> DataFrame:
    """Gross, contribution and direct margins plus the group's affiliation costs."""
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    options = StatementOptions(lo=lo, hi=hi)
    m = segment_margins(fact, segments, options, extra=affiliation_measure(fact))
    out = margins_ex_affiliation(m)
    return out.select(
        *REPORT_GRAIN,
        *[F.col(c).cast("double").alias(c) for c in
          ("gross_ex_affiliation", "contribution_ex_affiliation", "direct_ex_affiliation")],
    )


def margin_for_economic_group(
    spark: SparkSession, base: str, group: str = "-", lo: int = 202608, hi: int = 202608
) -> DataFrame:
    """Segment margins over the fact rows of one economic group ('-' for none)."""
    return margin_by_segment(spark, base, lo, hi, economic_group=group)


def margin_by_lookup_split(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Segment margins also split by the segment found by code and by tax id."""
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    grain = [*REPORT_GRAIN, "code_segment", "tax_segment"]
    m = segment_margins(fact, segments, StatementOptions(lo=lo, hi=hi), group_by=grain)
    out = _margin_output(m, grain)
    return out.select(*REPORT_GRAIN, *MARGIN_COLUMNS, "code_segment", "tax_segment")


def economic_group_margin(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Gross, contribution and direct margin per period and economic group."""
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    m = segment_margins(fact, segments, StatementOptions(lo=lo, hi=hi), group_by=["period", "economic_group"])
    return m.select(
        "period", "economic_group",
        *[F.col(c).cast("double").alias(c) for c in ("gross_margin", "contribution_margin", "direct_margin")],
    )


def source_kpis(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Main, secondary-brand and combined volume, transactions and commissions."""
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    sums = guarded_sums(fact, segments, source_kpi_measures(), StatementOptions(lo=lo, hi=hi))
    out = combine_source_kpis(sums)
    cols = []
    for x in ("volume", "txns", "total_commission", "acquirer_commission"):
        t = "bigint" if x == "txns" else DEC2
        cols += [F.col(f"{x}_{part}").cast(t).alias(f"{x}_{part}") for part in ("main", "sub", "combined")]
    return out.select(*REPORT_GRAIN, *cols)


def activity_kpis(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Value-added-service activity, billable terminals, SAS counts and row counts."""
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    measures = activity_kpi_measures()
    sums = guarded_sums(fact, segments, measures, StatementOptions(lo=lo, hi=hi))
    types = {"vas_volume_total": DEC2}
    return sums.select(*REPORT_GRAIN, *[F.col(n).cast(types.get(n, "bigint")).alias(n) for n in measures])


def sign_indicators(spark: SparkSession, base: str, lo: int = 202608, hi: int = 202608) -> DataFrame:
    """Signs of combined volume and transactions, revenue and the three margins."""
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    kpis = source_kpi_measures(FACILITATOR_TAX_ID)
    extra = {k: kpis[k] for k in ("volume_main_not_fac", "volume_sub", "txns_main_not_fac", "txns_sub")}
    m = segment_margins(fact, segments, StatementOptions(lo=lo, hi=hi), extra=extra)
    return m.select(
        *REPORT_GRAIN,
        sign_of(F.col("volume_main_not_fac") + F.col("volume_sub")).alias("volume_sign"),
        sign_of(F.col("txns_main_not_fac") + F.col("txns_sub")).alias("txns_sign"),
        sign_of(F.col("revenue_1") + F.col("revenue_2") + F.col("revenue_3")).alias("revenue_sign"),
        sign_of(F.col("gross_margin")).alias("gross_sign"),
        sign_of(F.col("contribution_margin")).alias("contribution_sign"),
        sign_of(F.col("direct_margin")).alias("direct_sign"),
    )


def scheme_fee_report(
    spark: SparkSession, base: str, lo: int = 202401, hi: int = 202608, gross_up: bool = False
) -> DataFrame:
    """Card-scheme and push-payment fee totals with four main-business KPIs.

    The secondary brand is excluded (rows with an unknown source stay).  With
    ``gross_up`` both fee totals are scaled by the tax gross-up factor.
    """
    fact, segments = read_fact(spark, base), read_segments(spark, base)
    kpis = source_kpi_measures()
    measures = {f"{x}_main": kpis[f"{x}_main"] for x in ("volume", "txns", "total_commission", "acquirer_commission")}
    measures.update(scheme_fee_measures(fact.columns))
    options = StatementOptions(lo=lo, hi=hi, excluded_sources=("SUB",), gross_up=gross_up)
    sums = guarded_sums(fact, segments, measures, options)
    sums = tax_gross_up(sums, ["acquiring_fees", "push_fees"], gross_up)
    out = sums.select(
        *REPORT_GRAIN,
        F.col("volume_main").cast(DEC2).alias("volume_main"),
        F.col("txns_main").cast("bigint").alias("txns_main"),
        F.col("total_commission_main").cast(DEC2).alias("total_commission_main"),
        F.col("acquirer_commission_main").cast(DEC2).alias("acquirer_commission_main"),
        F.col("acquiring_fees").cast("double").alias("acquiring_fees"),
        F.col("push_fees").cast("double").alias("push_fees"),
    )
    return order_result(out, REPORT_GRAIN)


def scheme_fee_report_gross_up(spark: SparkSession, base: str) -> DataFrame:
    """The scheme fee report with the tax gross-up switched on."""
    return scheme_fee_report(spark, base, gross_up=True)


def segment_margin_trend(spark: SparkSession, base: str, lo: int = 202301, hi: int = 202608) -> DataFrame:
    """Gross margin against the same source and segment in the previous calendar month.

    A window per (source, segment) ordered by a running month number looks
    exactly one month back, so a missing month yields NULL instead of the
    month before it.  Each window partition holds at most one row per month.
    """
    m = margin_by_segment(spark, base, lo, hi).select("period", "source", "segment", "gross_margin")
    w = Window.partitionBy("source", "segment").orderBy(month_index("period")).rangeBetween(-1, -1)
    previous = F.max("gross_margin").over(w)
    out = m.withColumn("previous_gross_margin", previous)
    return out.select(
        "period", "source", "segment", "gross_margin", "previous_gross_margin",
        (F.col("gross_margin") - F.col("previous_gross_margin")).alias("change"),
    )


def top_merchants_by_margin(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the highest direct margin in each period.

    Merchant totals come from one aggregate; the per-period ranking filter
    lets Spark insert a partial group limit before the shuffle, so each map
    task ships at most ``n`` rows per period.
    """
    fact = read_fact(spark, base)
    names = fact.columns
    fam = {k: v.row_value(names) for k, v in SECTION_FAMILIES.items()}
    direct = (
        (fam["revenue_1"] - fam["cost_1"]) + (fam["revenue_2"] - fam["cost_2"]) + (fam["revenue_3"] - fam["cost_3"])
        - fam["operating_expense"] - fam["assigned_expense"]
    )
    per_merchant = (
        fact.select("period", numeric_key("merchant_code").alias("merchant"), direct.alias("direct_margin"))
        .where(F.col("merchant").isNotNull())
        .groupBy("period", "merchant")
        .agg(F.sum("direct_margin").alias("direct_margin"))
    )
    w = Window.partitionBy("period").orderBy(F.col("direct_margin").desc(), F.col("merchant").asc())
    ranked = per_merchant.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("period", F.col("rank").cast("int").alias("rank"), "merchant", "direct_margin")
