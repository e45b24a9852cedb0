"""Line rules on both sides of every period cut-off, on rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import fact_rows
from ledgerline.operators import lines as L


def _by_period(df, column):
    return {r["period"]: r[column] for r in df.collect()}


def test_collect_and_pay_and_topups_switch_at_their_cut_offs(spark):
    rows = []
    for period in (202509, 202510, 202599, 202600, 202606, 202607):
        rows.append({"period": period, "source": "MAIN", "collect_pay_cost": 10, "collect_pay_revenue": 20,
                     "collect_pay_legacy": 30, "rev_topups": 1, "cost_topups": 2, "topup_rev_main": 3,
                     "topup_rev_sub": 4, "topup_cost_main": 5, "topup_cost_sub": 6,
                     "product": "VL", "subproduct": "3", "rev_txn_data": 100})
    fact = fact_rows(spark, rows)
    measures = L.effective_dated_measures()
    out = L.line_totals(fact, measures, {n: "double" for n in measures}, keys=("period",))
    assert _by_period(out, "l_1_1_6") == {202509: 0, 202510: 10, 202599: 10, 202600: 10, 202606: 10, 202607: 20}
    assert _by_period(out, "l_1_1_11") == {202509: 30, 202510: 0, 202599: 0, 202600: 0, 202606: 0, 202607: 0}
    old_revenue = 1 + 100 - 0
    new_revenue = 3 + 4
    assert _by_period(out, "l_2_1_9") == {202509: old_revenue, 202510: old_revenue, 202599: old_revenue,
                                          202600: new_revenue, 202606: new_revenue, 202607: new_revenue}
    assert _by_period(out, "l_2_2_6") == {202509: 2, 202510: 2, 202599: 2, 202600: 5 + 4, 202606: 9, 202607: 9}


def test_top_up_cost_keeps_unknown_and_drops_known_exclusions(spark):
    fact = fact_rows(spark, [
        {"period": 202501, "source": None, "product": None, "subproduct": None, "cost_topups": 1},
        {"period": 202501, "source": "SUB", "product": "AB", "subproduct": "1", "cost_topups": 10},
        {"period": 202501, "source": None, "product": "VV", "subproduct": "3", "cost_topups": 100},
        {"period": 202501, "source": "MAIN", "product": "AB", "subproduct": "1", "cost_topups": 1000},
    ])
    out = L.line_totals(fact, L.effective_dated_measures(), {n: "double" for n in L.effective_dated_measures()},
                        keys=("period",)).first()
    assert out["l_2_2_6"] == 1001


def test_retry_and_hot_portfolio_move_at_their_cut_offs(spark):
    rows = [{"period": p, "source": "MAIN", "fee_retry_sb": 1, "fee_retry_legacy": 10, "fee_retry_sa": 100,
             "portfolio_code_hot": 2, "portfolio_cuc_hot": 3} for p in (202412, 202501, 202512, 202601)]
    types = {"retry_sb": "decimal(38,4)", "retry_legacy": "decimal(38,4)", "retry_sa": "decimal(38,4)",
             "portfolio_hot": "double"}
    out = L.line_totals(fact_rows(spark, rows), L.reclassification_measures(), types, keys=("period",))
    assert _by_period(out, "retry_sb") == {202412: 0, 202501: 1, 202512: 1, 202601: 1}
    assert _by_period(out, "retry_legacy") == {202412: 10, 202501: 0, 202512: 0, 202601: 0}
    assert _by_period(out, "retry_sa") == {p: Decimal("100.0000") for p in (202412, 202501, 202512, 202601)}
    assert _by_period(out, "portfolio_hot") == {202412: 5, 202501: 5, 202512: 5, 202601: 0}


def test_contra_lines_guards(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "product": "VD", "foreign_adj_1": 1},
        {"source": "MAIN", "product": None, "foreign_adj_2": 2},
        {"source": "SUB", "business_line": "ACQUIRING", "acquirer_commission": 5, "total_commission": 3},
        {"source": "SUB", "business_line": None, "acquirer_commission": 50, "total_commission": 30},
        {"source": "SUB", "business_line": "LOANS", "acquirer_commission": 500},
        {"source": "MAIN", "dcc_discount": 7},
    ])
    types = {"l_1_1_5": "double", "l_1_1_7": "decimal(38,2)", "l_3_1_5_2": "decimal(38,2)"}
    out = L.line_totals(fact, L.contra_measures(), types, keys=("period",)).first()
    assert out["l_1_1_5"] == -2
    assert out["l_1_1_7"] == Decimal("2.00")
    assert out["l_3_1_5_2"] == Decimal("-7.00")


def test_routes_feed_several_lines_and_unrouted_products_go_to_data(spark):
    fact = fact_rows(spark, [
        {"source": "MAIN", "product": "VL", "subproduct": "3", "rev_cards": 1},
        {"source": "MAIN", "product": "VT", "subproduct": "1", "rev_setup": 2},
        {"source": "MAIN", "product": None, "subproduct": None, "rev_other": 4},
        {"source": "MAIN", "product": "ZZ", "subproduct": "9", "rev_txn_data": 8},
    ])
    got = {r["route"]: r["revenue"] for r in L.route_product_revenue(fact).collect()}
    assert got == pytest.approx({"topups": 1.0, "cryptogram": 2.0, "data": 12.0})
