"""The statement's numbered lines, built from the chart table.

A line is a code (``1.2.9.2``), a label, a hidden flag and signed terms; a term
is a set of fact columns with the rows it counts on, a gross-up flag and an
optional scenario switch.  Subtotals are not listed: every code of two or more
parts that stands above a line is the sum of its children.

Conditions are SQL text over raw row columns plus two helper columns the
statement adds before evaluating lines: ``product_key`` (the repaired one) and
``raw_key``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

# List columns of the chart and the row column that each is compared with.
ONLY = {"only_source": "source", "only_business_line": "business_line", "only_product_key": "product_key",
        "only_raw_key": "raw_key"}
SKIP = {"skip_source": "source", "skip_business_line": "business_line", "skip_product": "product",
        "skip_raw_key": "raw_key"}
FIRST_PERIOD, LAST_PERIOD = 0, 999999


@dataclass(frozen=True)
class Term:
    """Columns added with NULL as 0, then signed, guarded, scaled and switched."""

    columns: tuple[str, ...]
    sign: int = 1
    only_if: str | None = None
    unless: str | None = None
    gross_up: bool = False
    switch: str = ""


@dataclass(frozen=True)
class Line:
    code: str
    label: str
    terms: tuple[Term, ...]
    hidden: bool = False

    @property
    def column(self) -> str:
        return line_column(self.code)


def line_column(code: str) -> str:
    return "l_" + code.replace(".", "_")


def chart_lines(chart: DataFrame) -> list[Line]:
    """The lines of the chart in code order; terms that differ only in their column become one.

    The chart has a few hundred rows whatever the size of the fact, so it is read on the driver
    and turned into expressions.
    """
    terms: dict[str, dict[Term, list[str]]] = {}
    heads: dict[str, Row] = {}
    for row in sorted(chart.collect(), key=lambda r: r["term_id"]):
        heads.setdefault(row["line"], row)
        alike = terms.setdefault(row["line"], {})
        if row["measure"] is not None:
            alike.setdefault(_term(row), []).append(row["measure"])
    return [
        Line(code, heads[code]["label"],
             tuple(Term(tuple(columns), t.sign, t.only_if, t.unless, t.gross_up, t.switch)
                   for t, columns in terms[code].items()),
             heads[code]["hidden"])
        for code in sorted(heads, key=code_order)
    ]


def _term(row: Row) -> Term:
    """The chart row's conditions, without its column; an unknown value is on no list."""
    only = [_listed(column, row[name]) for name, column in ONLY.items() if row[name]]
    if (row["from_period"], row["to_period"]) != (FIRST_PERIOD, LAST_PERIOD):
        only.append(f"period BETWEEN {row['from_period']} AND {row['to_period']}")
    skip = [_listed(column, row[name]) for name, column in SKIP.items() if row[name]]
    return Term((), row["sign"], " AND ".join(only) or None, " OR ".join(skip) or None, row["gross_up"], row["switch"])


def _listed(column: str, values: Sequence[str]) -> str:
    escaped = [v.replace("\\", "\\\\").replace("'", "\\'") for v in values]
    return f"{column} IN ({', '.join(f"'{v}'" for v in escaped)})"


def subtotal_codes(lines: Sequence[Line]) -> list[str]:
    """Every proper code prefix of a line, of two parts or more: deepest first."""
    codes = set()
    for line in lines:
        parts = line.code.split(".")
        codes.update(".".join(parts[:n]) for n in range(2, len(parts)))
    return sorted(codes, key=lambda c: (-c.count("."), code_order(c)))


def children(code: str, lines: Sequence[Line], subtotals: Sequence[str]) -> list[str]:
    """Codes directly under ``code`` (lines and subtotals one level deeper)."""
    depth = code.count(".") + 1
    every = {line.code for line in lines} | set(subtotals)
    return sorted((c for c in every if c.startswith(code + ".") and c.count(".") == depth), key=code_order)


def code_order(code: str) -> list[int]:
    return [int(p) for p in code.split(".")]
