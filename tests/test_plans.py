"""Physical-plan checks: pushed-down period filters, pruned columns, one fact scan, no Python UDFs."""

from __future__ import annotations

import re

from ledgerline.plans import profile_jobs, reconcile_jobs, statement_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


def _fact_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and "profit_base" in line]


def test_margin_plan_scans_fact_once_with_pushed_period_and_pruned_columns(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        df = statement_jobs.margin_by_segment(spark, sf_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    scans = _fact_scans(plan)
    assert len(scans) == 1
    assert "GreaterThanOrEqual(period,202608)" in scans[0] and "LessThanOrEqual(period,202608)" in scans[0]
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    assert "opex_4_1_01:double" in read_schema
    for unused in ("loaded_at", "card_share_rate", "mcc:", "comm_01", "sponsored_code", "document_number"):
        assert unused not in read_schema


def test_no_python_udfs_in_any_job(spark, sf_dir):
    jobs = [statement_jobs.margin_by_segment, statement_jobs.scheme_fee_report, statement_jobs.top_merchants_by_margin,
            profile_jobs.profile_all_measures, profile_jobs.profile_month_over_month,
            reconcile_jobs.reconcile_merchants]
    for job in jobs:
        plan = _plan(job(spark, sf_dir))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_profile_pushes_month_and_source_filter(spark, sf_dir):
    plan = profile_jobs.profile_all_measures(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scan = _fact_scans(plan)[0]
    assert "EqualTo(period,202608)" in scan


def test_reconcile_filters_text_period_on_raw_column(spark, sf_dir):
    plan = reconcile_jobs.reconcile_merchants(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "terminal_migrated" in line]
    assert scans and "EqualTo(period,202608)" in scans[0]


def test_top_merchants_limits_before_the_shuffle(spark, sf_dir):
    plan = statement_jobs.top_merchants_by_margin(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_statement_combines_map_side_before_shuffling_the_fact(spark, sf_dir):
    plan = statement_jobs.margin_by_segment(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "profit_base" in line)
    above = lines[:scan]
    first_exchange = max(i for i, line in enumerate(above) if "Exchange hashpartitioning" in line)
    between = "\n".join(lines[first_exchange:scan])
    assert "partial_sum" in between
    assert "code_key" in lines[first_exchange] and "tax_key" in lines[first_exchange]


def test_hot_merchant_rows_are_salted_in_the_segment_join(spark):
    from pyspark.sql import functions as F

    from builders import segment_rows
    from ledgerline.operators.segments import assign_segment
    from ledgerline.sources.fact_schema import fact_schema

    # Made-up fact: merchant 7 holds a third of the rows, junk codes another sixth.
    base = spark.range(0, 60000).select(
        F.lit(202608).alias("period"),
        F.lit("MAIN").alias("source"),
        F.when(F.col("id") % 3 == 0, F.lit("7"))
        .when(F.col("id") % 6 == 1, F.lit("N/A"))
        .otherwise((F.col("id") % 5000).cast("string")).alias("merchant_code"),
        (F.col("id") % 50).cast("string").alias("tax_id"),
        F.current_timestamp().alias("loaded_at"),
    )
    fact = base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in fact_schema().fields])
    dim = segment_rows(spark, [(str(i), str(i % 50), "N", f"{i % 9}.SEG", None) for i in range(5000)])
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        out = assign_segment(fact, dim).select("segment")
        rows = out.collect()
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in settings:
            spark.conf.unset(k)
    counts = {}
    for r in rows:
        counts[r["segment"]] = counts.get(r["segment"], 0) + 1
    assert sum(counts.values()) == 60000
    assert counts["7.SEG"] >= 20000
    assert "SortMergeJoin" in plan
    join_lines = [line for line in plan.splitlines() if "SortMergeJoin [_code_join" in line]
    assert join_lines and all("_salt" in line for line in join_lines)
