"""Accruals for late loads, year-to-date figures and the migration check, on rows made up for the test and on the sample tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from builders import fact_rows

from ledgerline.operators.accruals import late_load_accrual
from ledgerline.operators.lines_chart import chart_lines
from ledgerline.plans.full_statement_jobs import statement_year_to_date
from ledgerline.plans.reconcile_jobs import reconcile_merchants, validate_migration
from ledgerline.sources.tables import read_chart


def at(year: int, month: int, day: int = 1, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_a_young_month_is_expected_to_grow_like_the_older_ones(spark, sf_dir, zone):
    loads = [
        (202601, at(2026, 1, 31, 23), 100), (202601, at(2026, 2), 50), (202601, at(2026, 3, 9), 15),
        (202602, at(2026, 2, 5), 100), (202602, at(2026, 3, 31, 23), 70), (202603, at(2026, 3, 2), 80),
        (202603, at(2026, 4), 999), (202604, at(2026, 3, 2), 999), (202603, None, 999), (202613, at(2026, 3), 999),
    ]
    rows = [{"period": p, "loaded_at": t, "acquirer_commission": a} for p, t, a in loads]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = late_load_accrual(fact_rows(spark, rows), chart_lines(read_chart(spark, sf_dir)), before=at(2026, 4)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r.period: (r.known, r.expected, r.accrual) for r in found if r.item == "1.1"}
    # By the next month 200 had become 320, and by the one after that 150 had become 165.
    want = {202601: (165, 165, 0), 202602: (170, 187, 17), 202603: (80, 80 * 1.6 * 1.1, 80 * 0.76)}
    assert got.keys() == want.keys() and len(found) == 18
    assert all(got[p] == pytest.approx(want[p]) for p in want)
    assert all(r.known == r.expected == r.accrual == 0 for r in found if r.item != "1.1")


def test_twelve_months_to_december_are_the_year(spark, sf_dir):
    rows = statement_year_to_date(spark, sf_dir, 202512).collect()
    assert len(rows) > 100 and any(r.year_to_date for r in rows)
    assert all(r.last_12_months == r.year_to_date for r in rows)


def test_validating_a_month_again_keeps_the_other_months(spark, sf_dir, tmp_path):
    target = str(tmp_path / "differences")
    for period in (202607, 202608):
        validate_migration(spark, sf_dir, period, target)
    files = {f for f in tmp_path.glob("differences/period=202607/*.parquet")}
    validate_migration(spark, sf_dir, 202608, target)
    assert files and files == {f for f in tmp_path.glob("differences/period=202607/*.parquet")}
    stored = {r["period"]: r["count"] for r in spark.read.parquet(target).groupBy("period").count().collect()}
    assert stored == {p: reconcile_merchants(spark, sf_dir, p).count() for p in (202607, 202608)}
