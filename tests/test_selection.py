"""Parameters that pick one period, source, merchant or terminal, sorted profiles and the search for hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.skew import heavy_keys, heavy_keys_of
from ledgerline.plans import profile_jobs, reconcile_jobs

# period, source, merchant, terminal, legacy and migrated amount of one measure; all made up for the test
ROWS = [
    (202607, "MAIN", "100", "T1", 5.0, 5.0),
    (202608, "MAIN", "100", "T1", 7.0, 8.0),
    (202608, "MAIN", "0200", "T2", 1.0, 4.0),
    (202608, "SUB", "100", "T1", 2.0, 9.0),
    (202608, None, "100", "T3", 3.0, 1.0),
]


@pytest.fixture(scope="module")
def terminals(spark, sf_dir, tmp_path_factory) -> str:
    """Both terminal tables with the sample tables' columns and only ``vol_nacional`` filled."""
    base = str(tmp_path_factory.mktemp("terminals"))
    for table, measure, amount in (("terminal_legacy", "volnacional", 4), ("terminal_migrated", "mig_vol_nacional", 5)):
        schema = spark.read.parquet(f"{sf_dir}/{table}.parquet").schema
        rows = spark.createDataFrame([(*r[:4], r[amount]) for r in ROWS], "period int, source string, merchant_code string, terminal string, amount double")
        columns = [F.col("amount" if f.name == measure else f.name if f.name in rows.columns else "empty").cast(f.dataType).alias(f.name) for f in schema]
        rows.withColumn("empty", F.lit(0)).select(columns).write.parquet(f"{base}/{table}.parquet")
    return base


def volumes(df) -> dict:
    keys = [c for c in ("period", "source", "merchant", "terminal") if c in df.columns]
    return {(r["side"], *(r[k] for k in keys)): float(r["vol_nacional"]) for r in df.collect()}


def test_source_totals_of_one_period_and_source(spark, terminals):
    every = volumes(reconcile_jobs.compare_source_totals(spark, terminals))
    assert len(every) == 8
    for wanted in ({"period": 202608}, {"source": "MAIN"}, {"period": 202608, "source": "MAIN"}):
        kept = volumes(reconcile_jobs.compare_source_totals(spark, terminals, **wanted))
        assert kept == {k: v for k, v in every.items() if k[1] == wanted.get("period", k[1]) and k[2] == wanted.get("source", k[2])}
    assert sorted(kept.values()) == [8.0, 12.0]


@pytest.mark.parametrize(
    ("wanted", "amounts"),
    [({"period": 202607}, [5, 5]), ({"source": "SUB"}, [2, 9]), ({"merchant": 200}, [1, 4]), ({"terminal": "T3"}, [1, 3]), ({"merchant": 1}, [])],
)
def test_terminal_totals_keep_only_what_is_asked(spark, terminals, wanted, amounts):
    assert sorted(volumes(reconcile_jobs.compare_terminal_totals(spark, terminals, **wanted)).values()) == amounts


def test_reconciliation_of_one_source_or_merchant(spark, terminals):
    def found(**wanted) -> set:
        rows = reconcile_jobs.reconcile_merchants(spark, terminals, **wanted).where("measure = 'vol_nacional'").collect()
        return {(r["source"], r["merchant"], abs(float(r["difference"]))) for r in rows}

    # A missing source matches none on the other side, so its whole amounts differ.
    assert found() == {("MAIN", 100, 1.0), ("MAIN", 200, 3.0), ("SUB", 100, 7.0), (None, 100, 1.0), (None, 100, 3.0)}
    assert found(source="MAIN") == {("MAIN", 100, 1.0), ("MAIN", 200, 3.0)}
    assert found(merchant=200) == {("MAIN", 200, 3.0)}


def test_profiles_can_be_sorted(spark, sf_dir):
    rows = [tuple(r)[:3] for r in profile_jobs.profile_for_merchants(spark, sf_dir, None, ordered=True).collect()]
    assert len(rows) > 100 and rows == sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2]))


def test_hot_values_of_several_keys_come_from_one_pass(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("a"), F.when(F.col("id") < 400, 7).otherwise(F.col("id")).alias("b"), F.lit(None).cast("bigint").alias("c"))
    found = heavy_keys_of(rows, ["a", "b", "c"])
    assert [sorted(x) for x in found] == [[0, 1, 2], [7], []]
    assert heavy_keys(rows, "b") == [7] and heavy_keys(rows.limit(0), "b") == []
