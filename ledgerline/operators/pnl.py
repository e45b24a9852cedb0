"""The full statement: every chart line, subtotals, margins, KPIs and signs.

One fact scan evaluates every line as a guarded row-level term (SQL text,
parsed once), the statement aggregation sums them at the merchant-month grain
and then at the report grain, and subtotals are added level by level as column
arithmetic on the few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.guards import add_all_sql, quote
from ledgerline.functions.keys import is_late_load, is_valid_month, month_index, raw_product_key, repaired_product_key
from ledgerline.operators.chart import StatementOptions, gross_up_factor
from ledgerline.operators.lines_chart import Line, Term, children, code_order, line_column, subtotal_codes
from ledgerline.operators.statement import (
    REPORT_GRAIN,
    activity_kpi_measures,
    combine_source_kpis,
    guarded_sums,
    sign_of,
    source_kpi_measures,
)

COUNT_KPIS = ["vas_txns_total", "pos_billable", "sas_post_txns", "sas_pre_txns", "movement", "status", "codes"]
KPI_COLUMNS = [
    "volume_main", "volume_sub", "volume_combined", "txns_main", "txns_sub", "txns_combined",
    "total_commission_main", "total_commission_sub", "total_commission_combined",
    "acquirer_commission_main", "acquirer_commission_sub", "acquirer_commission_combined",
    "vas_volume_total", *COUNT_KPIS,
]
SECTIONS = ["1.1", "1.2", "2.1", "2.2", "3.1", "3.2"]
MARGINS = [
    "margin_1", "margin_2", "margin_3", "gross_margin", "operating_expense", "contribution_margin",
    "assigned_expense", "direct_margin", "gross_ex_affiliation", "contribution_ex_affiliation", "direct_ex_affiliation",
]


def term_sql(term: Term, options: StatementOptions) -> str | None:
    """SQL text of one term, or None when a scenario switch removes it."""
    if term.switch == "AFFILIATION" and not options.affiliation:
        return None
    if term.switch == "ACCRUAL" and options.cash_view:
        return None
    expr = add_all_sql([f"CAST({quote(c)} AS DOUBLE)" for c in term.columns])
    if term.sign < 0:
        expr = f"(-{expr})"
    if term.unless:
        expr = f"CASE WHEN {term.unless} THEN NULL ELSE {expr} END"
    if term.only_if:
        expr = f"CASE WHEN {term.only_if} THEN {expr} END"
    if term.gross_up and options.gross_up:
        expr = f"({expr} * {gross_up_factor(True, options.gross_up_rate)!r})"
    return expr


def terms_sql(terms: Sequence[Term], options: StatementOptions) -> str:
    """SQL text of the row-wise sum of ``terms``."""
    return add_all_sql([t for t in (term_sql(t, options) for t in terms) if t is not None])


def line_measures(lines: Sequence[Line], options: StatementOptions) -> dict[str, Column]:
    """Row-level value of every line, and of the affiliation costs among them."""
    measures = {line.column: F.expr(terms_sql(line.terms, options)) for line in lines}
    return {**measures, "affiliation": affiliation_total(lines, options)}


def affiliation_total(lines: Sequence[Line], options: StatementOptions) -> Column:
    """The affiliation costs of one fact row, with its product keys."""
    return F.expr(terms_sql([t for line in lines for t in line.terms if t.switch == "AFFILIATION"], options))


def with_product_keys(fact: DataFrame) -> DataFrame:
    """The fact with the two product keys that the lines' conditions read."""
    return fact.withColumns({"product_key": repaired_product_key(), "raw_key": raw_product_key()})


def line_subtotals(df: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """Add every subtotal as the sum of its children, deepest level first."""
    subtotals = subtotal_codes(lines)
    out = df
    for depth in sorted({c.count(".") for c in subtotals}, reverse=True):
        level = {
            line_column(c): F.expr(add_all_sql([quote(line_column(k)) for k in children(c, lines, subtotals)]))
            for c in subtotals
            if c.count(".") == depth
        }
        out = out.withColumns(level)
    return out


def margin_columns(df: DataFrame, operating: Sequence[str], assigned: Sequence[str]) -> DataFrame:
    """Block margins and the margin cascade from the sections, with and without affiliation costs.

    ``operating`` and ``assigned`` name the columns that the two kinds of expense add up.
    """
    section = {code: F.col(line_column(code)) for code in SECTIONS}
    blocks = {f"margin_{n}": section[f"{n}.1"] - section[f"{n}.2"] for n in (1, 2, 3)}
    opex, allocated = (F.expr(add_all_sql([quote(c) for c in names])) for names in (operating, assigned))
    gross = blocks["margin_1"] + blocks["margin_2"] + blocks["margin_3"]
    cascade = {"gross": gross, "contribution": gross - opex, "direct": gross - opex - allocated}
    return df.withColumns({
        **blocks,
        "operating_expense": opex,
        "assigned_expense": allocated,
        **{f"{name}_margin": value for name, value in cascade.items()},
        **{f"{name}_ex_affiliation": value + F.col("affiliation") for name, value in cascade.items()},
    })


def with_subtotals_and_margins(sums: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """Line sums completed by every subtotal and margin."""
    subtotals = subtotal_codes(lines)
    operating, assigned = ([line_column(c) for c in children(block, lines, subtotals)] for block in ("4", "5"))
    return margin_columns(line_subtotals(sums, lines), operating, assigned)


def shown_items(lines: Sequence[Line]) -> dict[str, str]:
    """Items of the statement that readers see, each with its column: lines, subtotals, margins."""
    codes = [line.code for line in lines if not line.hidden] + subtotal_codes(lines)
    return {c: line_column(c) for c in sorted(codes, key=code_order)} | {m: m for m in MARGINS}


def full_statement(
    fact: DataFrame,
    segments: DataFrame,
    lines: Sequence[Line],
    options: StatementOptions = StatementOptions(),
    credit_sponsored: bool = False,
) -> DataFrame:
    """All figures of the statement per period, source and segment, hidden lines included."""
    measures = line_measures(lines, options) | source_kpi_measures() | activity_kpi_measures()
    sums = guarded_sums(with_product_keys(fact), segments, measures, options, credit_sponsored=credit_sponsored)
    out = with_subtotals_and_margins(combine_source_kpis(sums), lines)
    revenue = F.col(line_column("1.1")) + F.col(line_column("2.1")) + F.col(line_column("3.1"))
    return out.withColumns({
        "volume_sign": sign_of(F.col("volume_combined")),
        "txns_sign": sign_of(F.col("txns_combined")),
        "revenue_sign": sign_of(revenue),
        "gross_sign": sign_of(F.col("gross_margin")),
        "contribution_sign": sign_of(F.col("contribution_margin")),
        "direct_sign": sign_of(F.col("direct_margin")),
    })


def published(statement: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """The statement as its readers get it.

    Columns: the keys, 20 KPIs, every visible line and subtotal (``l_<code>``)
    in code order, the margins, the margins with affiliation added back and six
    sign indicators.  Hidden lines count in their subtotals but are not shown.
    """
    counts = {c for c in KPI_COLUMNS if c.startswith("txns") or c in COUNT_KPIS}
    return statement.selectExpr(
        *REPORT_GRAIN,
        *[f"CAST({c} AS {'bigint' if c in counts else 'decimal(38,2)'}) AS {c}" for c in KPI_COLUMNS],
        *[f"CAST({c} AS DOUBLE) AS {c}" for c in shown_items(lines).values()],
        "volume_sign", "txns_sign", "revenue_sign", "gross_sign", "contribution_sign", "direct_sign",
    )


def pnl_statement(
    fact: DataFrame,
    segments: DataFrame,
    lines: Sequence[Line],
    options: StatementOptions = StatementOptions(),
    credit_sponsored: bool = False,
) -> DataFrame:
    """The full statement per period, source and segment, without hidden lines."""
    return published(full_statement(fact, segments, lines, options, credit_sponsored), lines)


def subtotal_check(statement: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """Every subtotal of a full statement against the sum of its shown and hidden children."""
    subtotals, hidden = subtotal_codes(lines), {line.code for line in lines if line.hidden}
    records = []
    for code in sorted(subtotals, key=code_order):
        below = children(code, lines, subtotals)
        shown, unseen = (
            add_all_sql([line_column(c) for c in below if (c in hidden) == wanted]) for wanted in (False, True)
        )
        records.append(f"named_struct('subtotal', '{code}', 'children', {len(below)}, 'amount', {line_column(code)}, "
                       f"'shown_amount', double({shown}), 'hidden_amount', double({unseen}))")
    difference = "CAST(round(amount - shown_amount - hidden_amount, 2) AS DECIMAL(38,2))"
    return statement.selectExpr(*REPORT_GRAIN, f"inline(array({', '.join(records)}))").selectExpr(
        "*", f"{difference} AS difference", f"{difference} = 0 AS balanced"
    )


def section_total(lines: Sequence[Line], options: StatementOptions, *sections: str) -> Column:
    """The amount of one fact row, with its product keys, that counts on or below any of the ``sections``."""
    below = [t for line in lines if f"{line.code}.".startswith(tuple(s + "." for s in sections)) for t in line.terms]
    return F.expr(terms_sql(below, options))


def merchant_statement(
    fact: DataFrame, segments: DataFrame, lines: Sequence[Line], options: StatementOptions = StatementOptions()
) -> DataFrame:
    """Section totals and margins per period, source, merchant, segment and economic group.

    The facilitator's rows belong to its sub-merchants.  Sections are added up on each row, so a
    merchant carries nine sums through the shuffle instead of one per line.
    """
    measures = {line_column(code): section_total(lines, options, code) for code in SECTIONS}
    measures |= {"operating": section_total(lines, options, "4"), "assigned": section_total(lines, options, "5"), "affiliation": F.lit(0.0)}
    grain = ["period", "source", "code_key", "segment", "economic_group"]
    sums = guarded_sums(with_product_keys(fact), segments, measures, options, grain, credit_sponsored=True)
    return margin_columns(sums, ["operating"], ["assigned"]).select(
        "period", "source", F.col("code_key").alias("merchant"), "segment", "economic_group",
        *[F.col(line_column(code)).alias("s_" + code.replace(".", "_")) for code in SECTIONS],
        "gross_margin", "operating_expense", "contribution_margin", "assigned_expense", "direct_margin",
    )


def item_amounts(sums: DataFrame, lines: Sequence[Line], keys: Sequence[str]) -> DataFrame:
    """Line sums as one row per key and shown item: ``item, amount``."""
    records = ", ".join(f"named_struct('item', '{item}', 'amount', double({column}))"
                        for item, column in shown_items(lines).items())
    return with_subtotals_and_margins(sums, lines).selectExpr(*keys, f"inline(array({records}))")


def restatement(fact: DataFrame, lines: Sequence[Line]) -> DataFrame:
    """Every item of the statement per month with late loads: as closed, and what the late rows add."""
    measures = line_measures(lines, StatementOptions())
    late = F.coalesce(is_late_load(), F.lit(False))
    rows = with_product_keys(fact.where(is_valid_month()))
    sums = rows.select("period", late.alias("late"), *[value.alias(name) for name, value in measures.items()])
    sums = sums.groupBy("period", "late").agg(*[F.expr(f"sum({name}) AS {name}") for name in measures])
    items = item_amounts(sums, lines, ["period", "late"])
    return items.groupBy("period", "item").agg(
        F.sum(F.when(~F.col("late"), F.col("amount")).otherwise(0.0)).alias("closed_amount"),
        F.sum(F.when(F.col("late"), F.col("amount")).otherwise(0.0)).alias("late_amount"),
        F.max("late").alias("restated"),
    ).where("restated").drop("restated")


def year_to_date(fact: DataFrame, segments: DataFrame, lines: Sequence[Line], period: int) -> DataFrame:
    """Every item of one month's statement per source and segment, beside the months and years it is read against.

    The fact is read once, from January of the year before; every month counts under its own rules.
    A group with rows anywhere in that range has all items, with 0 for months without rows.
    """
    year, month = divmod(period, 100)
    options = StatementOptions(lo=(year - 1) * 100 + 1, hi=period)
    rows = with_product_keys(fact.where(is_valid_month()))
    items = item_amounts(guarded_sums(rows, segments, line_measures(lines, options), options), lines, REPORT_GRAIN)
    ago = F.lit(year * 12 + month - 1) - month_index("period")
    spans = {
        "month": (0, 0), "previous_month": (1, 1), "month_last_year": (12, 12),
        "year_to_date": (0, month - 1), "year_to_date_last_year": (12, month + 11), "last_12_months": (0, 11),
    }
    return items.groupBy("source", "segment", "item").agg(
        *[F.sum(F.when(ago.between(*span), F.col("amount")).otherwise(0.0)).alias(name) for name, span in spans.items()]
    )
