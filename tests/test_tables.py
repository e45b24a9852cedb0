"""Table-maintaining jobs: schema checks, quarantine, partition replacement, merges, refresh.

Small fact files written here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import fact_rows
from ledgerline.operators import profile as P
from ledgerline.operators.quality import duplicate_loads
from ledgerline.plans import table_jobs as TJ
from ledgerline.sources import sinks
from ledgerline.sources.tables import read_fact


def _write_input(df, folder):
    path = os.path.join(folder, "profit_base.parquet")
    df.write.parquet(path)
    return path


def test_ingest_rejects_missing_or_retyped_columns(spark, tmp_path):
    fact = fact_rows(spark, [{"source": "MAIN", "volume": 1}])
    missing = _write_input(fact.drop("volume"), str(tmp_path / "a"))
    with pytest.raises(ValueError, match="missing column volume"):
        sinks.ingest_fact(spark, missing, str(tmp_path / "t1"), str(tmp_path / "q1"))
    retyped = _write_input(fact.withColumn("volume", F.col("volume").cast("double")), str(tmp_path / "b"))
    with pytest.raises(ValueError, match="column volume is double"):
        sinks.ingest_fact(spark, retyped, str(tmp_path / "t2"), str(tmp_path / "q2"))


def test_ingest_quarantines_bad_months_and_reruns_idempotently(spark, tmp_path):
    rows = [{"period": p, "source": "MAIN", "volume": 1} for p in (202608, 202608, 202607, 202613, 202600, 189912)]
    src = _write_input(fact_rows(spark, rows), str(tmp_path / "in"))
    table, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    first = {r["period"]: r["rows"] for r in sinks.ingest_fact(spark, src, table, quarantine).collect()}
    again = {r["period"]: r["rows"] for r in sinks.ingest_fact(spark, src, table, quarantine).collect()}
    assert first == again == {202608: 2, 202607: 1}
    assert spark.read.parquet(quarantine).count() == 3
    assert spark.read.parquet(table).count() + spark.read.parquet(quarantine).count() == len(rows)


def test_ingest_checks_every_file(spark, tmp_path):
    fact = fact_rows(spark, [{"source": "MAIN", "volume": 1}])
    for name, first, second in (("a", fact, fact.drop("volume")), ("b", fact.drop("volume"), fact)):
        src = str(tmp_path / name)
        first.write.parquet(src)
        second.write.mode("append").parquet(src)
        with pytest.raises(ValueError, match="missing column volume"):
            sinks.ingest_fact(spark, src, str(tmp_path / "t"), str(tmp_path / "q"))


def test_ingest_keeps_further_columns_and_each_inputs_quarantine(spark, tmp_path):
    table, quarantine = str(tmp_path / "fact"), str(tmp_path / "quarantine")
    bad = fact_rows(spark, [{"period": p, "source": "MAIN"} for p in (202608, 202613)]).withColumn("fee_new_01", F.lit(2.5))
    inputs = [_write_input(bad, str(tmp_path / name)) for name in ("one", "two")]
    for src in inputs:
        sinks.ingest_fact(spark, src, table, quarantine).collect()
    assert spark.read.parquet(quarantine).count() == 2
    assert [r["fee_new_01"] for r in spark.read.parquet(table).collect()] == [2.5]
    bad.where("period = 202608").write.mode("overwrite").parquet(inputs[0])
    sinks.ingest_fact(spark, inputs[0], table, quarantine).collect()
    assert spark.read.parquet(quarantine).count() == 1


def test_repeats_tell_apart_where_a_null_stands(spark):
    rows = spark.createDataFrame([(1, 5, None), (1, None, 5), (1, None, 5)], "period int, x int, y int")
    assert [tuple(r) for r in duplicate_loads(rows, ["period"]).collect()] == [(1, 2)]


def test_export_rerun_replaces_only_its_partitions(spark, sf_dir, tmp_path):
    target = str(tmp_path / "export")
    full = TJ.export_profile(spark, sf_dir, target, periods=[202607, 202608])
    before = {r["period"]: r["n"] for r in full.groupBy("period").agg(F.count("*").alias("n")).collect()}
    again = TJ.export_profile(spark, sf_dir, target, periods=[202608])
    after = {r["period"]: r["n"] for r in again.groupBy("period").agg(F.count("*").alias("n")).collect()}
    assert before == after and set(before) == {202607, 202608}


def test_merge_is_idempotent_and_deletes_vanished_keys(spark, sf_dir, tmp_path):
    target = str(tmp_path / "profile")
    fact = read_fact(spark, sf_dir)
    measures = P.discover_measures(fact)
    rows = P.profile(fact, measures, P.ProfileOptions(period=202608))
    n = rows.count()
    first = TJ.merge_period(spark, target, rows, 202608)
    assert first == {"inserted": n, "deleted": 0, "updated": 0, "unchanged": 0}
    second = TJ.merge_period(spark, target, rows, 202608)
    assert second == {"inserted": 0, "deleted": 0, "updated": 0, "unchanged": n}
    fewer = rows.where(F.col("measure") != "volume")
    third = TJ.merge_period(spark, target, fewer, 202608)
    assert third["deleted"] == n - fewer.count() and third["inserted"] == 0
    assert spark.read.parquet(target).where("measure = 'volume'").count() == 0


def test_refresh_rewrites_only_restated_periods(spark, sf_dir, tmp_path):
    out = TJ.incremental_margin_refresh(spark, sf_dir, str(tmp_path / "m"))
    from ledgerline.plans.statement_jobs import margin_by_segment
    full = margin_by_segment(spark, sf_dir, 202301, 202608)
    key = ["period", "source", "segment"]
    a = {tuple(r[k] for k in key): r["direct_margin"] for r in out.collect()}
    b = {tuple(r[k] for k in key): r["direct_margin"] for r in full.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-6) for k in b)
    state = sinks.read_state(spark, str(tmp_path / "m" / "_watermark"), "watermark_micros bigint")
    newest = read_fact(spark, sf_dir).agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    assert state["watermark_micros"] == newest + 1


def test_ingested_table_prunes_partitions_for_the_readers(spark, sf_dir, tmp_path):
    target = str(tmp_path / "warehouse")
    written = TJ.ingest_fact(spark, sf_dir, target)
    fact = read_fact(spark, target)
    assert fact.count() == sum(r["rows"] for r in written.collect())
    one = fact.where(F.col("period") == 202608)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan and "(period#" in plan.split("PartitionFilters: [")[1]
    assert one.count() == read_fact(spark, sf_dir).where("period = 202608").count()
