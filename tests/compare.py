"""Row-set comparison of a Spark result with reference rows, tolerant on floats."""

from __future__ import annotations

import datetime
import decimal
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row: Sequence, idx: Sequence[int]):
    out = []
    for i in idx:
        v = _norm(row[i])
        if isinstance(v, float):
            v = round(v, 6)
        out.append((v is not None, v if v is not None else 0))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def assert_same_rows(
    actual: DataFrame | list,
    expected: list,
    columns: Sequence[str] | None = None,
    key: Sequence[str] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-6,
    ordered: bool = False,
) -> None:
    if isinstance(actual, DataFrame):
        columns = columns or actual.columns
        got = [tuple(r) for r in actual.collect()]
    else:
        got = [tuple(r) for r in actual]
    exp = [tuple(r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    width = len(got[0]) if got else 0
    if key and columns:
        idx = [list(columns).index(k) for k in key] + list(range(width))
    else:
        idx = list(range(width))
    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(r, idx))
        exp = sorted(exp, key=lambda r: _sort_key(r, idx))
    for n, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e), f"row width differs at {n}: {g} vs {e}"
        for i, (a, b) in enumerate(zip(g, e)):
            name = columns[i] if columns else i
            assert _close(a, b, rel, abs_tol), f"row {n} column {name}: {a!r} != {b!r}\n got {g}\n exp {e}"
