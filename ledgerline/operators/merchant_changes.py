"""How merchants change: unusual months, the causes of a changed margin, and what new merchants pay back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import is_valid_month, month_index, numeric_key, sponsored_merchant_text
from ledgerline.operators.chart import StatementOptions
from ledgerline.operators.lines_chart import Line
from ledgerline.operators.pnl import affiliation_total, section_total, with_product_keys
from ledgerline.operators.statement import guarded_sums

REVENUES, COSTS = ("1.1", "2.1", "3.1"), ("1.2", "2.2", "3.2")
#: Subtotals and lines of the statement that hold the cost of acquiring merchants.
ACQUISITION = ("3.2.5", "3.2.8", "3.2.9")
CAUSES = ("won", "lost", "volume_effect", "mix_effect", "price_effect", "other_effect")


def _gross(lines: Sequence[Line]) -> Column:
    options = StatementOptions()
    return section_total(lines, options, *REVENUES) - section_total(lines, options, *COSTS)


def _median(ordered: Column) -> Column:
    """The middle of a sorted array, or the mean of the middle two."""
    size = F.size(ordered)
    return (F.element_at(ordered, F.floor((size + 1) / 2).cast("int")) + F.element_at(ordered, F.floor(size / 2).cast("int") + 1)) / 2


def unusual_months(fact: DataFrame, lines: Sequence[Line], months: int = 12, least: int = 6, factor: float = 5) -> DataFrame:
    """Merchant months whose volume, commission or direct margin lies far from the months before.

    A month is compared with the merchant's months among the ``months`` before it, of which there must be ``least``:
    it is unusual if it differs from their median by more than ``factor`` times their median deviation from it.
    The fact is added up to merchant months first, so a merchant's window holds one row per month.
    """
    direct = _gross(lines) - section_total(lines, StatementOptions(), "4", "5")
    measures = {"volume": F.col("volume"), "total_commission": F.col("total_commission"), "direct_margin": direct}
    rows = with_product_keys(fact.where(is_valid_month())).select(
        "period", numeric_key(sponsored_merchant_text()).alias("merchant"), *[m.alias(name) for name, m in measures.items()]
    )
    totals = rows.where("merchant IS NOT NULL").groupBy("period", "merchant").agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    # Whole cents as doubles: medians and differences of them are exact.
    cents = [F.struct(F.lit(m).alias("measure"), F.round(F.round(m, 2).cast("double") * 100).alias("value")) for m in measures]
    long = totals.select("period", "merchant", F.array(*cents).alias("values"))
    before = Window.partitionBy("merchant").orderBy(month_index("period")).rangeBetween(-months, -1)
    told = long.withColumn("past", F.collect_list("values").over(before)).where(F.size("past") >= least)
    told = told.select("period", "merchant", F.size("past").alias("history_months"), "past", F.posexplode("values").alias("place", "now"))
    history = F.array_sort(F.transform("past", lambda month: F.get(month, F.col("place"))["value"]))
    told = told.select("period", "merchant", "history_months", "now.*", history.alias("history")).withColumn("typical", _median(F.col("history")))
    told = told.withColumn("spread", _median(F.array_sort(F.transform("history", lambda x: F.abs(x - F.col("typical"))))))
    unusual = told.where(F.abs(F.col("value") - F.col("typical")) > factor * F.col("spread"))
    return unusual.select("period", "merchant", "measure", *[(F.col(c) / 100).alias(c) for c in ("value", "typical", "spread")], "history_months")


def margin_change_causes(fact: DataFrame, segments: DataFrame, lines: Sequence[Line], before: int, after: int) -> DataFrame:
    """The change of gross margin between two months per source and segment, split into causes that add up to it.

    Merchants found in one month only are ``won`` or ``lost``.  For those with volume in both, ``volume_effect`` is what the
    group's growth would have brought at the old mix and margins, ``mix_effect`` comes from merchants that grew
    unlike the group, and ``price_effect`` from changed margins per volume.  The rest is ``other_effect``.
    """
    options = StatementOptions(lo=min(before, after), hi=max(before, after), periods=(before, after))
    measures = {"volume": F.coalesce(F.col("volume").cast("double"), F.lit(0.0)), "margin": _gross(lines), "n": F.lit(1)}
    sums = guarded_sums(
        with_product_keys(fact), segments, measures, options, ["period", "source", "segment", "code_key"], credit_sponsored=True
    )

    def of(period: int, column: str) -> Column:
        return F.sum(F.when(F.col("period") == period, F.col(column)).otherwise(0))

    merchants = sums.groupBy("source", "segment", "code_key").agg(
        of(after, "volume").alias("v"), of(after, "margin").alias("m"), of(after, "n").alias("n"),
        of(before, "volume").alias("v0"), of(before, "margin").alias("m0"), of(before, "n").alias("n0"),
    )
    kind = F.when(F.col("n0") == 0, "won").when(F.col("n") == 0, "lost").when((F.col("v") > 0) & (F.col("v0") > 0), "kept").otherwise("other")

    def total(value: str, *kinds: str) -> Column:
        counted = F.col("kind").isin(*kinds) if kinds else F.lit(True)
        return F.coalesce(F.sum(F.when(counted, F.expr(value))), F.lit(0.0))

    groups = merchants.withColumn("kind", kind).groupBy("source", "segment").agg(
        total("m0").alias("margin_before"), total("m").alias("margin_after"), total("m", "won").alias("won"), total("-m0", "lost").alias("lost"),
        total("m - m0", "other").alias("other_effect"), total("m0", "kept").alias("kept_before"), total("m", "kept").alias("kept_after"),
        total("try_divide(v * m0, v0)", "kept").alias("at_old_price"),
        F.coalesce(F.try_divide(total("v", "kept"), total("v0", "kept")), F.lit(1.0)).alias("growth"),
    )
    return groups.withColumns({
        "change": F.expr("margin_after - margin_before"),
        "volume_effect": F.expr("kept_before * (growth - 1)"),
        "mix_effect": F.expr("at_old_price - growth * kept_before"),
        "price_effect": F.expr("kept_after - at_old_price"),
    }).select("source", "segment", *[F.col(c).cast("double").alias(c) for c in ("margin_before", "margin_after", "change", *CAUSES)])


def cohort_payback(fact: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """Merchants by the month they joined: how many are active at each age, and whether margin has covered their acquisition.

    A merchant joins with its first month of rows.  Every cohort runs to the latest month of the data; months in which none
    of its merchants has rows count 0.  The fact is added up to merchant months and then to cohorts, which are few.
    """
    options = StatementOptions()
    margin = _gross(lines) - section_total(lines, options, "4") + affiliation_total(lines, options)
    rows = with_product_keys(fact.where(is_valid_month())).select(
        "period", numeric_key(sponsored_merchant_text()).alias("merchant"),
        section_total(lines, options, *ACQUISITION).alias("cost"), margin.alias("margin"),
    )
    months = rows.where("merchant IS NOT NULL").groupBy("merchant", "period").agg(F.sum("cost").alias("cost"), F.sum("margin").alias("margin"))
    months = months.withColumn("cohort", F.min("period").over(Window.partitionBy("merchant")))
    cohorts = months.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("active"), F.sum("cost").alias("cost"), F.sum("margin").alias("margin"))
    # One row per pair of months from here on.  Each row also stands for the months without rows that follow it.
    month, by_age = month_index("period"), Window.partitionBy("cohort").orderBy("period")
    cohorts = cohorts.withColumn("last", F.max(month).over(Window.partitionBy()))
    until = F.coalesce(F.lead(month).over(by_age) - 1, F.col("last"))
    ages = cohorts.withColumns({"start": month - month_index("cohort"), "until": until - month_index("cohort")})
    ages = ages.select("cohort", "active", "cost", "margin", "start", F.explode(F.sequence("start", "until")).alias("age"))

    def here(column: str) -> Column:
        return F.when(F.col("age") == F.col("start"), F.col(column)).otherwise(0)

    so_far = Window.partitionBy("cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ages.select(
        "cohort", "age", F.first("active").over(so_far).alias("merchants"), here("active").cast("bigint").alias("active"),
        here("cost").cast("double").alias("affiliation_cost"), here("margin").cast("double").alias("margin"),
        F.sum(here("cost")).over(so_far).alias("cumulative_cost"), F.sum(here("margin")).over(so_far).alias("cumulative_margin"),
    ).withColumn("paid_back", F.round("cumulative_margin", 2) >= F.round("cumulative_cost", 2))
