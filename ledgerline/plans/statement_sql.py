"""Reference SQL (DuckDB dialect) for the statement jobs.

Written independently of the Spark code, straight from the business rules,
over views named after the tables.  The tests run each query on DuckDB and
compare it with the Spark job.
"""

# Usable numeric keys: trimmed text of 1-18 ASCII digits as bigint, else NULL.
CODE_KEY = "CASE WHEN regexp_full_match(trim(merchant_code), '[0-9]{1,18}') THEN CAST(trim(merchant_code) AS BIGINT) END"
TAX_KEY = "CASE WHEN regexp_full_match(trim(tax_id), '[0-9]{1,18}') THEN CAST(trim(tax_id) AS BIGINT) END"

SEGMENT_LOOKUP_BY_CODE_SQL = f"""
SELECT {CODE_KEY} AS key, max(segment) AS segment, max(economic_group) AS economic_group
FROM segment_map
WHERE dim_source = 'N' AND {CODE_KEY} IS NOT NULL
GROUP BY 1
"""

SEGMENT_LOOKUP_BY_TAX_SQL = f"""
SELECT {TAX_KEY} AS key, max(segment) AS segment, max(economic_group) AS economic_group
FROM segment_map
WHERE dim_source = 'N' AND {TAX_KEY} IS NOT NULL
GROUP BY 1
"""

ASSIGN_SEGMENT_SQL = f"""
WITH c AS ({SEGMENT_LOOKUP_BY_CODE_SQL}), t AS ({SEGMENT_LOOKUP_BY_TAX_SQL}),
f AS (SELECT *, {CODE_KEY} AS code_key, {TAX_KEY} AS tax_key FROM profit_base)
SELECT f.period, f.source, f.merchant_code, f.tax_id, f.product, f.subproduct, f.code_key, f.tax_key,
       c.segment AS code_segment, t.segment AS tax_segment,
       CASE WHEN f.source = 'SUB' THEN '10.SUB' ELSE coalesce(c.segment, t.segment) END AS segment,
       coalesce(c.economic_group, t.economic_group, '-') AS economic_group
FROM f LEFT JOIN c ON f.code_key = c.key LEFT JOIN t ON f.tax_key = t.key
"""

# Row-level section families of the margin statement, NULL terms as 0.  Each
# select item uses at most one COLUMNS pattern; _FAMILY_TOTALS combines them.
_FAMILY_PARTS = """
  coalesce(acquirer_commission, 0) + coalesce(rev_government, 0) + coalesce(rev_transport_fee, 0)
    + coalesce(rev_vending, 0) + coalesce(rev_campaign_incentive, 0) AS r1,
  coalesce(list_sum(list_value(*COLUMNS('^fee_'))), 0) + coalesce(auth_cost_mpi, 0) + coalesce(auth_cost_verified, 0) AS c1,
  coalesce(rev_txn_data, 0) + coalesce(rev_pos_active, 0) + coalesce(rev_cards, 0) + coalesce(rev_setup, 0)
    + coalesce(rev_other, 0) + coalesce(rev_analytics, 0) + coalesce(rev_fraud, 0) + coalesce(rev_loans, 0)
    + coalesce(rev_topups, 0) + coalesce(rev_funds_transfer, 0) + coalesce(rev_closed_brand, 0) + coalesce(rev_pifo, 0) AS r2,
  coalesce(list_sum(list_value(*COLUMNS('^pp_fee_'))), 0) + coalesce(cost_topups, 0) + coalesce(cost_quota, 0)
    + coalesce(cost_fleets, 0) + coalesce(cost_closed_brand, 0) AS c2,
  coalesce(list_sum(list_value(*COLUMNS('^oth_rev_'))), 0) + coalesce(dcc_revenue, 0) - coalesce(dcc_discount, 0) AS r3,
  coalesce(list_sum(list_value(*COLUMNS('^oth_cost_'))), 0) + coalesce(dcc_provider_cost, 0) + coalesce(dcc_risk_cost, 0) AS c3_own,
  coalesce(list_sum(list_value(*COLUMNS('^dcc_fee_'))), 0) AS c3_dcc_fee,
  coalesce(list_sum(list_value(*COLUMNS('^aff_'))), 0) AS aff,
  coalesce(list_sum(list_value(*COLUMNS('^opex_4_'))), 0) AS opex_own,
  coalesce(list_sum(list_value(*COLUMNS('^portfolio_'))), 0) AS opex_portfolio,
  coalesce(list_sum(list_value(*COLUMNS('^dep_4_6_'))), 0) AS dep,
  coalesce(list_sum(list_value(*COLUMNS('^alloc_5_'))), 0) - coalesce(alloc_5_3_02, 0) AS alloc_base,
  coalesce(alloc_5_3_02, 0) AS alloc_5302
"""
_FAMILY_TOTALS = "r1, c1, r2, c2, r3, c3_own + c3_dcc_fee AS c3_base, aff, opex_own + opex_portfolio AS opex_base, dep, alloc_base, alloc_5302"

# Fact rows with keys, segments and family values.
_SEGMENTED_FACT = f"""
c AS ({SEGMENT_LOOKUP_BY_CODE_SQL}), t AS ({SEGMENT_LOOKUP_BY_TAX_SQL}),
f0 AS (SELECT period, source, tax_id, business_line, product, volume, txns, total_commission, acquirer_commission,
             vas_txns, vas_volume, pos_billable, sas_post_txns, sas_pre_txns, movement, status,
             {CODE_KEY} AS code_key, {TAX_KEY} AS tax_key, {_FAMILY_PARTS}
      FROM profit_base WHERE period BETWEEN 202608 AND 202608),
f AS (SELECT period, source, tax_id, business_line, product, volume, txns, total_commission, acquirer_commission,
             vas_txns, vas_volume, pos_billable, sas_post_txns, sas_pre_txns, movement, status,
             code_key, tax_key, {_FAMILY_TOTALS} FROM f0),
s AS (SELECT f.*, c.segment AS code_segment, t.segment AS tax_segment,
             CASE WHEN f.source = 'SUB' THEN '10.SUB' ELSE coalesce(c.segment, t.segment) END AS segment,
             coalesce(c.economic_group, t.economic_group, '-') AS economic_group
      FROM f LEFT JOIN c ON f.code_key = c.key LEFT JOIN t ON f.tax_key = t.key)
"""


def _margins(cash_view: bool = False, affiliation: bool = True) -> str:
    c3 = "sum(c3_base)" + (" + sum(aff)" if affiliation else "")
    opex = "sum(opex_base)" + ("" if cash_view else " + sum(dep)")
    alloc = "sum(alloc_base)" + ("" if cash_view else " + sum(alloc_5302)")
    m1, m2, m3 = "(sum(r1) - sum(c1))", "(sum(r2) - sum(c2))", f"(sum(r3) - ({c3}))"
    gross = f"({m1} + {m2} + {m3})"
    return f"""{m1}::DOUBLE AS margin_1, {m2}::DOUBLE AS margin_2, {m3}::DOUBLE AS margin_3,
  {gross}::DOUBLE AS gross_margin, ({opex})::DOUBLE AS operating_expense,
  ({gross} - ({opex}))::DOUBLE AS contribution_margin, ({alloc})::DOUBLE AS assigned_expense,
  ({gross} - ({opex}) - ({alloc}))::DOUBLE AS direct_margin"""


MARGIN_BY_SEGMENT_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment, {_margins()}
FROM s GROUP BY period, source, segment
"""

MARGIN_BY_SEGMENT_CASH_VIEW_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment, {_margins(cash_view=True)}
FROM s GROUP BY period, source, segment
"""

MARGIN_BY_SEGMENT_NO_AFFILIATION_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment, {_margins(affiliation=False)}
FROM s GROUP BY period, source, segment
"""

MARGINS_EX_AFFILIATION_SQL = f"""
WITH {_SEGMENTED_FACT}, m AS (
  SELECT period, source, segment, {_margins()}, sum(aff) AS aff FROM s GROUP BY period, source, segment)
SELECT period, source, segment, (gross_margin + aff)::DOUBLE AS gross_ex_affiliation,
       (contribution_margin + aff)::DOUBLE AS contribution_ex_affiliation,
       (direct_margin + aff)::DOUBLE AS direct_ex_affiliation
FROM m
"""

MARGIN_FOR_ECONOMIC_GROUP_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment, {_margins()}
FROM s WHERE economic_group = '-' GROUP BY period, source, segment
"""

MARGIN_BY_LOOKUP_SPLIT_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment, {_margins()}, code_segment, tax_segment
FROM s GROUP BY period, source, segment, code_segment, tax_segment
"""

ECONOMIC_GROUP_MARGIN_SQL = f"""
WITH {_SEGMENTED_FACT}, m AS (
  SELECT period, economic_group, {_margins()} FROM s GROUP BY period, economic_group)
SELECT period, economic_group, gross_margin, contribution_margin, direct_margin FROM m
"""

SOURCE_KPIS_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment,
  coalesce(sum(volume) FILTER (WHERE source <> 'SUB'), 0)::DECIMAL(38,2) AS volume_main,
  coalesce(sum(volume) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0)::DECIMAL(38,2) AS volume_sub,
  (coalesce(sum(volume) FILTER (WHERE tax_id <> '20990000171' AND source <> 'SUB'), 0)
   + coalesce(sum(volume) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0))::DECIMAL(38,2) AS volume_combined,
  coalesce(sum(txns) FILTER (WHERE source <> 'SUB'), 0)::BIGINT AS txns_main,
  coalesce(sum(txns) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0)::BIGINT AS txns_sub,
  (coalesce(sum(txns) FILTER (WHERE tax_id <> '20990000171' AND source <> 'SUB'), 0)
   + coalesce(sum(txns) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0))::BIGINT AS txns_combined,
  coalesce(sum(total_commission) FILTER (WHERE source <> 'SUB'), 0)::DECIMAL(38,2) AS total_commission_main,
  coalesce(sum(total_commission) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0)::DECIMAL(38,2) AS total_commission_sub,
  (coalesce(sum(total_commission) FILTER (WHERE source <> 'SUB'), 0)
   + coalesce(sum(acquirer_commission) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0))::DECIMAL(38,2) AS total_commission_combined,
  coalesce(sum(acquirer_commission) FILTER (WHERE source <> 'SUB'), 0)::DECIMAL(38,2) AS acquirer_commission_main,
  coalesce(sum(acquirer_commission) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0)::DECIMAL(38,2) AS acquirer_commission_sub,
  (coalesce(sum(acquirer_commission) FILTER (WHERE source <> 'SUB'), 0)
   + coalesce(sum(acquirer_commission) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0))::DECIMAL(38,2) AS acquirer_commission_combined
FROM s GROUP BY period, source, segment
"""

ACTIVITY_KPIS_SQL = f"""
WITH {_SEGMENTED_FACT}
SELECT period, source, segment,
  (coalesce(sum(vas_txns), 0) + coalesce(sum(txns) FILTER (WHERE source = 'SUB' AND business_line IN ('LOANS', 'TOPUPS')), 0))::BIGINT AS vas_txns_total,
  (coalesce(sum(vas_volume), 0) + coalesce(sum(volume) FILTER (WHERE source = 'SUB' AND business_line IN ('LOANS', 'TOPUPS')), 0))::DECIMAL(38,2) AS vas_volume_total,
  coalesce(sum(pos_billable), 0)::BIGINT AS pos_billable,
  coalesce(sum(sas_post_txns), 0)::BIGINT AS sas_post_txns,
  coalesce(sum(sas_pre_txns), 0)::BIGINT AS sas_pre_txns,
  coalesce(sum(movement) FILTER (WHERE NOT coalesce(tax_id = '20990000171' AND source <> 'SUB', false)), 0)::BIGINT AS movement,
  coalesce(sum(status) FILTER (WHERE NOT coalesce(tax_id = '20990000171' AND source <> 'SUB', false)), 0)::BIGINT AS status,
  count(*) FILTER (WHERE NOT coalesce(tax_id = '20990000171' AND source <> 'SUB', false))::BIGINT AS codes
FROM s GROUP BY period, source, segment
"""

SIGN_INDICATORS_SQL = f"""
WITH {_SEGMENTED_FACT}, m AS (
  SELECT period, source, segment, {_margins()},
    coalesce(sum(volume) FILTER (WHERE tax_id <> '20990000171' AND source <> 'SUB'), 0)
      + coalesce(sum(volume) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0) AS vol,
    coalesce(sum(txns) FILTER (WHERE tax_id <> '20990000171' AND source <> 'SUB'), 0)
      + coalesce(sum(txns) FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0) AS trx,
    sum(r1) + sum(r2) + sum(r3) AS rev
  FROM s GROUP BY period, source, segment)
SELECT period, source, segment,
  sign(round(vol, 2))::INT AS volume_sign, sign(round(trx, 2))::INT AS txns_sign,
  sign(round(rev, 2))::INT AS revenue_sign, sign(round(gross_margin, 2))::INT AS gross_sign,
  sign(round(contribution_margin, 2))::INT AS contribution_sign, sign(round(direct_margin, 2))::INT AS direct_sign
FROM m
"""


def _scheme_fee_report(factor: str) -> str:
    return f"""
WITH c AS ({SEGMENT_LOOKUP_BY_CODE_SQL}), t AS ({SEGMENT_LOOKUP_BY_TAX_SQL}),
f0 AS (
  SELECT period, source, volume, txns, total_commission, acquirer_commission,
    {CODE_KEY} AS code_key, {TAX_KEY} AS tax_key,
    CASE WHEN product = 'VD' THEN 0 ELSE coalesce(list_sum(list_value(*COLUMNS('^fee_s[ab]_(fix|var)_'))), 0) END AS fee_fix_var,
    coalesce(list_sum(list_value(*COLUMNS('^fee_s[ab]_ticket_'))), 0) AS fee_ticket,
    coalesce(fee_retry_sa, 0)
      + CASE WHEN period > 202412 THEN coalesce(fee_retry_sb, 0) ELSE 0 END
      + CASE WHEN period <= 202412 THEN coalesce(fee_retry_legacy, 0) ELSE 0 END AS fee_retry,
    coalesce(list_sum(list_value(*COLUMNS('^fee_(fines|pipf|subs|annual)_'))), 0) AS fee_other,
    coalesce(list_sum(list_value(*COLUMNS('^pp_fee_'))), 0) AS push_fee
  FROM profit_base
  WHERE period BETWEEN 202401 AND 202608 AND (source IS NULL OR source <> 'SUB')),
f AS (SELECT *, fee_fix_var + fee_ticket + fee_retry + fee_other AS acq_fee FROM f0)
SELECT f.period, f.source,
  CASE WHEN f.source = 'SUB' THEN '10.SUB' ELSE coalesce(c.segment, t.segment) END AS segment,
  coalesce(sum(volume) FILTER (WHERE f.source IS NOT NULL), 0)::DECIMAL(38,2) AS volume_main,
  coalesce(sum(txns) FILTER (WHERE f.source IS NOT NULL), 0)::BIGINT AS txns_main,
  coalesce(sum(total_commission) FILTER (WHERE f.source IS NOT NULL), 0)::DECIMAL(38,2) AS total_commission_main,
  coalesce(sum(acquirer_commission) FILTER (WHERE f.source IS NOT NULL), 0)::DECIMAL(38,2) AS acquirer_commission_main,
  (sum(acq_fee) * {factor})::DOUBLE AS acquiring_fees,
  (sum(push_fee) * {factor})::DOUBLE AS push_fees
FROM f LEFT JOIN c ON f.code_key = c.key LEFT JOIN t ON f.tax_key = t.key
GROUP BY 1, 2, 3
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
"""


SCHEME_FEE_REPORT_SQL = _scheme_fee_report("1.0")
SCHEME_FEE_REPORT_GROSS_UP_SQL = _scheme_fee_report("(1 + 0.4035) / 1.30")

SEGMENT_MARGIN_TREND_SQL = MARGIN_BY_SEGMENT_SQL.replace(
    "WHERE period BETWEEN 202608 AND 202608", "WHERE period BETWEEN 202301 AND 202608"
).join(["WITH mbs AS (", """)
SELECT a.period, a.source, a.segment, a.gross_margin, b.gross_margin AS previous_gross_margin,
       a.gross_margin - b.gross_margin AS change
FROM mbs a LEFT JOIN mbs b
  ON b.period = CASE WHEN a.period % 100 = 1 THEN a.period - 89 ELSE a.period - 1 END
 AND a.source IS NOT DISTINCT FROM b.source AND a.segment IS NOT DISTINCT FROM b.segment
"""])

TOP_MERCHANTS_BY_MARGIN_SQL = f"""
WITH f0 AS (
  SELECT period, {CODE_KEY} AS merchant, {_FAMILY_PARTS} FROM profit_base),
f AS (SELECT period, merchant, {_FAMILY_TOTALS} FROM f0),
m AS (
  SELECT period, merchant,
    sum(r1 - c1 + r2 - c2 + r3 - c3_base - aff - opex_base - dep - alloc_base - alloc_5302) AS direct_margin
  FROM f WHERE merchant IS NOT NULL GROUP BY period, merchant),
r AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY direct_margin DESC, merchant ASC) AS rank FROM m)
SELECT period, rank::INT AS rank, merchant, direct_margin::DOUBLE AS direct_margin FROM r WHERE rank <= 10
"""
