"""Streaming totals survive a stop and restart, and equal one batch over the same rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from builders import fact_rows
from ledgerline.streaming import fact_stream


def _rows():
    # Made-up loads: late and repeated rows, NULL source and NULL amounts.
    utc = datetime.timezone.utc
    out = []
    for i in range(30):
        out.append({
            "period": 202601 + (i % 3),
            "source": [None, "MAIN", "SUB"][i % 3],
            "merchant_code": str(100 + i % 5),
            "volume": None if i % 7 == 0 else i,
            "txns": i,
            "total_commission": 1,
            "acquirer_commission": None,
            "loaded_at": datetime.datetime(2026, 2 + i % 6, 1, tzinfo=utc),
        })
    return out + out[:4]


def test_stream_restart_neither_loses_nor_double_counts(spark, tmp_path):
    fact = fact_rows(spark, _rows())
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    totals_sink, late_sink = str(tmp_path / "totals"), str(tmp_path / "late")
    months = sorted(r[0] for r in fact.select(F.date_format("loaded_at", "yyyyMM")).distinct().collect())
    for m in months[:3]:
        fact.where(F.date_format("loaded_at", "yyyyMM") == m).write.mode("append").parquet(landing)
    fact_stream.stream_period_totals(spark, landing, checkpoint + "/t", totals_sink)
    fact_stream.stream_late_loads(spark, landing, checkpoint + "/l", late_sink)
    for m in months[3:]:
        fact.where(F.date_format("loaded_at", "yyyyMM") == m).write.mode("append").parquet(landing)
    got = fact_stream.stream_period_totals(spark, landing, checkpoint + "/t", totals_sink)
    batch = fact_stream.period_totals(fact)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    late = fact_stream.stream_late_loads(spark, landing, checkpoint + "/l", late_sink)
    expected = fact_stream.late_loads(fact)
    assert sorted(map(tuple, late.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert late.count() > 0
