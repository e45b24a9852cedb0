"""The full statement against a brute-force pandas computation of its lines, subtotals and expenses.

The pandas side goes through the chart table term by term; an unknown value is
on no list, so it neither includes a term nor drops it.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest

from sample_tables import scale_dir
from ledgerline.plans import full_statement_jobs

FACILITATOR = "20990000171"
DIGITS = re.compile(r"[0-9]{1,18}")


def _key(series: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and np.isnan(v)):
            return None
        t = v.strip(" ")
        return int(t) if DIGITS.fullmatch(t) else None
    return series.map(one)


def _true(cond: pd.Series) -> pd.Series:
    return cond.fillna(False).astype(bool)


def _product_key(row) -> str | None:
    """The repaired product key of one fact row, rule by rule."""
    source, product, sub = row["source"], row["product"], row["subproduct"]
    blank = product in (None, "", "0")
    if row["tax_id"] == "20990000252":
        return "VL-5"
    first, second = product, sub
    if source is not None and source != "SUB" and (blank or sub == "BP"):
        first = "BS"
    elif source == "SUB" and (blank or sub == "PR"):
        first = "PK"
    if (sub == "" and product not in (None, "")) or sub == "20":
        second = product
    elif source is not None and blank:
        second = "BA" if source == "SUB" else "BP"
    elif row["period"] >= 202401 and product == "VD" and sub == "2":
        second = "8"
    return None if first is None or second is None else f"{first.strip(' ')}-{second.strip(' ')}"


def _chart_amounts(fact: pd.DataFrame, chart: pd.DataFrame) -> dict[str, pd.Series]:
    """Row-level amount of every line and subtotal, adding one chart term after the other."""
    raw = fact[["period", "source", "tax_id", "business_line", "product", "subproduct"]].astype(object)
    raw = raw.where(raw.notna(), None)
    raw["product_key"] = [_product_key(r) for r in raw.to_dict("records")]
    raw["raw_key"] = raw["product"] + "-" + raw["subproduct"]
    amounts: dict[str, pd.Series] = {}
    for term in chart.to_dict("records"):
        counts = fact["period"].between(term["from_period"], term["to_period"])
        for name in ("source", "business_line", "product_key", "raw_key"):
            if len(term[f"only_{name}"]):
                counts &= raw[name].isin(list(term[f"only_{name}"]))
        for name in ("source", "business_line", "product", "raw_key"):
            counts &= ~raw[name].isin(list(term[f"skip_{name}"]))
        value = 0.0 * counts
        if term["measure"] is not None:
            value = (fact[term["measure"]].astype(float).fillna(0) * term["sign"]).where(counts, 0.0)
        parts = term["line"].split(".")
        for n in range(2, len(parts) + 1):
            column = "l_" + "_".join(parts[:n])
            amounts[column] = amounts[column] + value if column in amounts else value
    return amounts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_lines_match_brute_force(spark, folder):
    base = scale_dir(folder)
    fact = pd.read_parquet(os.path.join(base, "profit_base.parquet"))
    fact = fact[(fact["period"] >= 202401) & (fact["period"] <= 202608)].copy()
    dim = pd.read_parquet(os.path.join(base, "segment_map.parquet"))
    dim = dim[dim["dim_source"] == "N"]

    def lookup(col):
        d = dim.assign(key=_key(dim[col])).dropna(subset=["key", "segment"])
        return d.groupby("key")["segment"].max()

    by_code, by_tax = lookup("merchant_code"), lookup("tax_id")
    code_seg = _key(fact["merchant_code"]).map(by_code)
    tax_seg = _key(fact["tax_id"]).map(by_tax)
    segment = code_seg.where(code_seg.notna(), tax_seg)
    fact["segment"] = np.where(fact["source"] == "SUB", "10.SUB", segment)

    src = fact["source"]
    known_sub = src.notna() & (src == "SUB")
    known_vas = fact["business_line"].isin(["LOANS", "TOPUPS"])

    chart = pd.read_parquet(os.path.join(base, "statement_chart.parquet"))
    lines = pd.DataFrame(_chart_amounts(fact, chart), index=fact.index)
    sections = {n: [c for c in lines if re.fullmatch(rf"l_{n}_\d+", c)] for n in (4, 5)}
    lines["operating_expense"] = lines[sections[4]].sum(axis=1)
    lines["assigned_expense"] = lines[sections[5]].sum(axis=1)
    lines["gross_margin"] = sum(lines[f"l_{n}_1"] - lines[f"l_{n}_2"] for n in (1, 2, 3))
    lines = lines.drop(columns=["l_" + c.replace(".", "_") for c in chart[chart["hidden"]]["line"].unique()])
    not_fac_main = ~(_true(fact["tax_id"] == FACILITATOR)) & src.notna() & (src != "SUB") & fact["tax_id"].notna()
    sub_not_vas = known_sub & fact["business_line"].notna() & ~known_vas
    vol = fact["volume"].astype(float).fillna(0)
    lines["volume_combined"] = np.where(not_fac_main, vol, 0.0) + np.where(sub_not_vas, vol, 0.0)

    keys = fact[["period", "source", "segment"]].astype(object).where(fact[["period", "source", "segment"]].notna(), None)
    grouped = pd.concat([keys, lines], axis=1).groupby(["period", "source", "segment"], dropna=False).sum()
    expected = {tuple(None if (isinstance(v, float) and np.isnan(v)) else v for v in k): row
                for k, row in grouped.iterrows()}

    got = {(r["period"], r["source"], r["segment"]): r.asDict()
           for r in full_statement_jobs.pnl_by_segment(spark, base, 202401, 202608).collect()}
    assert set(got) == set(expected)
    for k, row in expected.items():
        for col in lines.columns:
            assert float(got[k][col]) == pytest.approx(row[col], rel=1e-9, abs=1e-6), (k, col)
