"""Unusual merchant months and the causes of a changed margin, on rows made up for the test and on the sample tables."""

from __future__ import annotations

import pytest
from builders import fact_rows

from ledgerline.operators.lines_chart import chart_lines
from ledgerline.operators.merchant_changes import CAUSES, cohort_payback, unusual_months
from ledgerline.plans.merchant_change_jobs import margin_change_causes
from ledgerline.sources.tables import read_chart


def test_a_month_is_held_against_the_twelve_before_it(spark, sf_dir):
    volumes = {202401: 10, 202402: 12, 202403: 11, 202405: 13, 202406: 9, 202407: 11, 202408: 11, 202409: 40, 202410: 12, 202512: 999}
    rows = [{"period": p, "merchant_code": "0000000042", "volume": v} for p, v in volumes.items()]
    rows += [{"period": p, "merchant_code": "7", "volume": 5} for p in range(202401, 202408)] + [{"period": 202408, "merchant_code": "7", "volume": 6}]
    rows += [{"period": 202408, "merchant_code": "N/A", "volume": 10**6}, {"period": 202413, "merchant_code": "42", "volume": 1}]
    found = unusual_months(fact_rows(spark, rows), chart_lines(read_chart(spark, sf_dir))).where("measure = 'volume'").collect()
    got = {(r.period, r.merchant): (r.value, r.typical, r.spread, r.history_months) for r in found}
    # December 2025 has no month within the year before it.
    assert got == {(202409, 42): (40.0, 11.0, 1.0, 7), (202408, 7): (6.0, 5.0, 0.0, 7)}


@pytest.mark.parametrize("months", [(202607, 202608), (202512, 202606), (202608, 202608)])
def test_causes_add_up_to_the_change(spark, sf_dir, months):
    rows = margin_change_causes(spark, sf_dir, *months).collect()
    assert len(rows) > 10
    for r in rows:
        assert sum(r[c] for c in CAUSES) == pytest.approx(r.change, abs=1e-4)
        assert r.margin_after - r.margin_before == pytest.approx(r.change, abs=1e-6)
    if months[0] == months[1]:
        assert all(abs(r[c]) < 1e-4 for r in rows for c in CAUSES)
    else:
        assert all(any(abs(r[c]) > 1 for r in rows) for c in CAUSES[:5])


def test_cohorts_run_through_months_without_rows(spark, sf_dir):
    rows = [{"period": p, "merchant_code": m, "acquirer_commission": a}
            for p, m, a in [(202511, "1", 5), (202511, "2", 5), (202602, "1", 7), (202602, "1", 1), (202601, "3", -2), (202513, "4", 9), (202603, "x", 9)]]
    got = cohort_payback(fact_rows(spark, rows), chart_lines(read_chart(spark, sf_dir))).orderBy("cohort", "age").collect()
    assert [(r.cohort, r.age, r.merchants, r.active, r.margin, r.cumulative_margin, r.paid_back) for r in got] == [
        (202511, 0, 2, 2, 10.0, 10.0, True), (202511, 1, 2, 0, 0.0, 10.0, True), (202511, 2, 2, 0, 0.0, 10.0, True),
        (202511, 3, 2, 1, 8.0, 18.0, True), (202601, 0, 1, 1, -2.0, -2.0, False), (202601, 1, 1, 0, 0.0, -2.0, False),
    ]
