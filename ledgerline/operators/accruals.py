"""Accruals for late loads: what closed months still lack, judged by how earlier months filled up."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import is_valid_month, month_index
from ledgerline.operators.chart import StatementOptions
from ledgerline.operators.lines_chart import Line, line_column
from ledgerline.operators.pnl import SECTIONS, section_total, with_product_keys
from ledgerline.session import saved


def late_load_accrual(fact: DataFrame, lines: Sequence[Line], before: datetime) -> DataFrame:
    """Known, expected and missing amount of every month and statement section, from the rows loaded before an instant.

    A row's age is the number of calendar months (UTC) between its period and its load.  The growth from one age to the next
    is measured over all months old enough to show it, and a younger month is expected to grow alike.
    Months that begin after ``before`` are left out; where nothing is known of an age, nothing is added.
    """
    last = before.astimezone(timezone.utc) - timedelta(microseconds=1)
    # The day counted from the epoch doesn't depend on the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    loaded = F.year(day) * 12 + F.month(day) - 1
    reach = F.lit(last.year * 12 + last.month - 1) - month_index("period")
    rows = with_product_keys(fact.where(is_valid_month() & (F.col("loaded_at") < F.lit(before)))).select(
        "period", reach.alias("reach"), F.greatest(loaded - month_index("period"), F.lit(0)).alias("age"),
        *[section_total(lines, StatementOptions(), code).alias(line_column(code)) for code in SECTIONS],
    )
    sums = rows.where("reach >= 0").groupBy("period", "reach", "age").agg(*[F.sum(line_column(c)).alias(line_column(c)) for c in SECTIONS])
    records = ", ".join(f"named_struct('item', '{c}', 'amount', {line_column(c)})" for c in SECTIONS)
    # One row per month, age and section, read twice below.
    amounts = saved(sums.selectExpr("period", "reach", "age", f"inline(array({records}))"), "amounts-by-age")

    steps = amounts.where("reach > 0").withColumn("step", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
    growth = steps.groupBy("item", "step").agg(
        F.sum(F.when(F.col("age") <= F.col("step") + 1, F.col("amount")).otherwise(0.0)).alias("later"),
        F.sum(F.when(F.col("age") <= F.col("step"), F.col("amount")).otherwise(0.0)).alias("earlier"),
    ).withColumn("factor", F.when(F.col("earlier") == 0, 1.0).otherwise(F.try_divide("later", "earlier")))
    onwards = Window.partitionBy("item").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = growth.select("item", F.col("step").alias("reach"), F.product("factor").over(onwards).alias("growth"))

    known = amounts.groupBy("period", "reach", "item").agg(F.sum("amount").alias("known"))
    return known.join(to_come, ["item", "reach"], "left").select(
        "period", "item", "known", (F.col("known") * F.coalesce("growth", F.lit(1.0))).alias("expected")
    ).withColumn("accrual", F.col("expected") - F.col("known"))
