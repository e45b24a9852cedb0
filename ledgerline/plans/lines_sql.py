"""Reference SQL (DuckDB dialect) for the line-level and data-quality jobs."""

from ledgerline.plans.profile_sql import NON_MEASURES

_BLANK = "(product IS NULL OR product = '' OR product = '0')"
PRODUCT_KEY = f"""(trim(CASE WHEN tax_id = '20990000252' THEN 'VL'
               WHEN source <> 'SUB' AND ({_BLANK} OR subproduct = 'BP') THEN 'BS'
               WHEN source = 'SUB' AND ({_BLANK} OR subproduct = 'PR') THEN 'PK'
               ELSE product END)
 || '-' ||
 trim(CASE WHEN tax_id = '20990000252' THEN '5'
           WHEN (subproduct = '' AND product <> '') OR subproduct = '20' THEN product
           WHEN source <> 'SUB' AND {_BLANK} THEN 'BP'
           WHEN source = 'SUB' AND {_BLANK} THEN 'BA'
           WHEN period >= 202401 AND product = 'VD' AND subproduct = '2' THEN '8'
           ELSE subproduct END))"""
RAW_KEY = "(product || '-' || subproduct)"
_REV5 = ("(coalesce(rev_txn_data, 0) + coalesce(rev_pos_active, 0) + coalesce(rev_cards, 0)"
         " + coalesce(rev_setup, 0) + coalesce(rev_other, 0))")
_MERCHANT = "CASE WHEN regexp_full_match(trim(merchant_code), '[0-9]{1,18}') THEN CAST(trim(merchant_code) AS BIGINT) END"

PRODUCT_KEY_MIX_SQL = f"""
SELECT period, {PRODUCT_KEY} AS product_key, count(*)::BIGINT AS rows,
       coalesce(sum(volume), 0)::DECIMAL(38,2) AS volume
FROM profit_base GROUP BY 1, 2
"""

PRODUCT_REVENUE_ROUTES_SQL = f"""
WITH f AS (SELECT period, source, {PRODUCT_KEY} AS k, {RAW_KEY} AS raw, product, {_REV5} AS rev5 FROM profit_base),
routed AS (
  SELECT period, source, 'cryptogram' AS route, rev5 FROM f WHERE k IN ('VT-1')
  UNION ALL SELECT period, source, 'diners_amex', rev5 FROM f WHERE k IN ('VT-4', 'VT-6')
  UNION ALL SELECT period, source, 'fleets', rev5 FROM f WHERE k IN ('VL-1')
  UNION ALL SELECT period, source, 'p2p', rev5 FROM f WHERE k IN ('VD-0', 'VD-1')
  UNION ALL SELECT period, source, 'loyalty', rev5 FROM f WHERE k IN ('VF-1', 'VF-2', 'VF-3')
  UNION ALL SELECT period, source, 'financial', rev5 FROM f WHERE k IN ('VV-1', 'VV-2')
  UNION ALL SELECT period, source, 'lending', rev5 FROM f WHERE k IN ('VP-0', 'PS-CP')
  UNION ALL SELECT period, source, 'processing', rev5 FROM f WHERE k IN ('VT-2', 'VT-3', 'VT-5')
  UNION ALL SELECT period, source, 'push_payments', rev5 FROM f
            WHERE k IN ('VD-3', 'VD-4', 'VD-5', 'VD-6', 'VD-7', 'MC-4', 'VD-9')
  UNION ALL SELECT period, source, 'giftcards', rev5 FROM f WHERE k IN ('VV-3')
  UNION ALL SELECT period, source, 'debt_payment', rev5 FROM f WHERE k IN ('VD-8', 'VD-2')
  UNION ALL SELECT period, source, 'topups', rev5 FROM f WHERE raw IN ('VL-3')
  UNION ALL SELECT period, source, 'correspondent', rev5 FROM f WHERE raw IN ('VL-4')
  UNION ALL SELECT period, source, 'data', rev5 FROM f
            WHERE product IS NULL OR product NOT IN ('VD', 'VF', 'VP', 'VT', 'VV', 'VL', 'MC', 'PS'))
SELECT period, source, route, sum(rev5)::DOUBLE AS revenue FROM routed GROUP BY 1, 2, 3
"""

EFFECTIVE_DATED_LINES_SQL = f"""
SELECT period, source,
  coalesce(sum(CASE WHEN period <= 202509 THEN 0 WHEN period <= 202606 THEN collect_pay_cost
                    ELSE collect_pay_revenue END), 0)::DOUBLE AS l_1_1_6,
  coalesce(sum(CASE WHEN period <= 202509 THEN collect_pay_legacy END), 0)::DOUBLE AS l_1_1_11,
  CASE WHEN period < 202600 THEN
         coalesce(sum(rev_topups), 0) + coalesce(sum(CASE WHEN {RAW_KEY} = 'VL-3' THEN {_REV5} END), 0)
         - coalesce(sum(CASE WHEN source = 'SUB' THEN cost_topups END), 0)
       ELSE coalesce(sum(CASE WHEN source = 'SUB' THEN topup_rev_sub END), 0)
         + coalesce(sum(CASE WHEN source = 'MAIN' THEN coalesce(topup_rev_main, 0) + coalesce(topup_rev_sub, 0) END), 0)
  END::DOUBLE AS l_2_1_9,
  CASE WHEN period < 202600 THEN
         coalesce(sum(cost_topups) FILTER (WHERE NOT coalesce(source = 'SUB' OR {RAW_KEY} = 'VV-3', false)), 0)
       ELSE coalesce(sum(CASE WHEN source = 'SUB' THEN topup_cost_sub END), 0)
         + coalesce(sum(CASE WHEN source = 'MAIN' THEN coalesce(topup_cost_main, 0) + coalesce(topup_rev_sub, 0) END), 0)
  END::DOUBLE AS l_2_2_6
FROM profit_base GROUP BY period, source
"""

PERIOD_RECLASSIFICATION_SQL = """
SELECT period, source,
  CASE WHEN period > 202412 THEN coalesce(sum(fee_retry_sb), 0) ELSE 0 END::DECIMAL(38,4) AS retry_sb,
  CASE WHEN period <= 202412 THEN coalesce(sum(fee_retry_legacy), 0) ELSE 0 END::DECIMAL(38,4) AS retry_legacy,
  coalesce(sum(fee_retry_sa), 0)::DECIMAL(38,4) AS retry_sa,
  CASE WHEN period <= 202512 THEN coalesce(sum(coalesce(portfolio_code_hot, 0) + coalesce(portfolio_cuc_hot, 0)), 0)
       ELSE 0 END::DOUBLE AS portfolio_hot
FROM profit_base GROUP BY period, source
"""

CONTRA_LINES_SQL = """
SELECT period, source,
  (-coalesce(sum(coalesce(foreign_adj_1, 0) + coalesce(foreign_adj_2, 0) + coalesce(foreign_adj_3, 0)
                 + coalesce(foreign_adj_4, 0)) FILTER (WHERE product IS NULL OR product <> 'VD'), 0))::DOUBLE AS l_1_1_5,
  coalesce(sum(coalesce(acquirer_commission, 0) - coalesce(total_commission, 0))
           FILTER (WHERE source = 'SUB' AND business_line NOT IN ('LOANS', 'TOPUPS')), 0)::DECIMAL(38,2) AS l_1_1_7,
  (-coalesce(sum(dcc_discount), 0))::DECIMAL(38,2) AS l_3_1_5_2
FROM profit_base GROUP BY period, source
"""

SPONSORED_MERCHANT_TOTALS_SQL = """
WITH f AS (SELECT period, volume, total_commission,
                  trim(CASE WHEN source = 'MAIN' AND tax_id = '20990000171' THEN sponsored_code ELSE merchant_code END) AS t
           FROM profit_base)
SELECT period, CASE WHEN regexp_full_match(t, '[0-9]{1,18}') THEN CAST(t AS BIGINT) END AS merchant,
       count(*)::BIGINT AS rows, coalesce(sum(volume), 0)::DECIMAL(38,2) AS volume,
       coalesce(sum(total_commission), 0)::DECIMAL(38,2) AS total_commission
FROM f GROUP BY 1, 2
"""

INVALID_KEY_TOTALS_SQL = f"""
SELECT period, source, count(*)::BIGINT AS rows, coalesce(sum(volume), 0)::DECIMAL(38,2) AS volume,
       coalesce(sum(total_commission), 0)::DECIMAL(38,2) AS total_commission,
       count(DISTINCT merchant_code)::BIGINT AS raw_codes
FROM profit_base WHERE {_MERCHANT} IS NULL GROUP BY period, source
"""

WATCHED_KEYS = """'VT-1', 'VT-4', 'VT-6', 'VL-1', 'VD-0', 'VD-1', 'VF-1', 'VF-2', 'VF-3',
    'VV-1', 'VV-2', 'VP-0', 'PS-CP', 'VT-2', 'VT-3', 'VT-5', 'VD-3', 'VD-4', 'VD-5', 'VD-6', 'VD-7', 'MC-4',
    'VD-9', 'VV-3', 'VD-8', 'VD-2'"""

ORPHAN_PRODUCT_KEYS_SQL = f"""
SELECT DISTINCT f.product, f.subproduct
FROM profit_base f
WHERE f.product || '-' || f.subproduct IN ({WATCHED_KEYS})
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product = f.product AND c.subproduct = f.subproduct)
"""

FACT_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT period, count(*) AS n FROM (SELECT DISTINCT * FROM profit_base) GROUP BY period)
SELECT f.period, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE source IS NULL)::BIGINT AS null_source,
  count(*) FILTER (WHERE {_MERCHANT} IS NULL)::BIGINT AS bad_code,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(tax_id), '[0-9]{{1,18}}'), false))::BIGINT AS bad_tax,
  count(*) FILTER (WHERE {_BLANK})::BIGINT AS blank_product,
  (count(*) - any_value(c.n))::BIGINT AS repeats,
  count(*) FILTER (WHERE loaded_at >= (make_timestamp(
        CASE WHEN f.period % 100 = 12 THEN f.period // 100 + 1 ELSE f.period // 100 END,
        CASE WHEN f.period % 100 = 12 THEN 1 ELSE f.period % 100 + 1 END, 1, 0, 0, 0)
        + INTERVAL 30 DAY) AT TIME ZONE 'UTC')::BIGINT AS late_rows,
  count(*) FILTER (WHERE volume < 0)::BIGINT AS negative_volume
FROM profit_base f JOIN c ON f.period = c.period GROUP BY f.period
"""

DUPLICATE_LOAD_CHECK_SQL = """
SELECT period, source, merchant_code, product, subproduct, loaded_at, copies::BIGINT AS copies
FROM (SELECT *, count(*) AS copies FROM profit_base GROUP BY ALL) WHERE copies >= 2
"""

# Whether chart term t counts on the amount l; an unknown value is on no list.
TERM_COUNTS = """t.measure = l.measure AND l.period BETWEEN t.from_period AND t.to_period
    AND (len(only_source) = 0 OR coalesce(list_contains(only_source, l.source), false))
    AND (len(only_business_line) = 0 OR coalesce(list_contains(only_business_line, l.business_line), false))
    AND (len(only_product_key) = 0 OR coalesce(list_contains(only_product_key, l.k), false))
    AND (len(only_raw_key) = 0 OR coalesce(list_contains(only_raw_key, l.raw), false))
    AND NOT coalesce(list_contains(skip_source, l.source), false)
    AND NOT coalesce(list_contains(skip_business_line, l.business_line), false)
    AND NOT coalesce(list_contains(skip_product, l.product), false)
    AND NOT coalesce(list_contains(skip_raw_key, l.raw), false)"""

# Every non-zero amount with the number of chart terms that count on its row.
STATEMENT_COVERAGE_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS id, period, source, business_line, product, {PRODUCT_KEY} AS k, {RAW_KEY} AS raw,
                  CAST(COLUMNS(* EXCLUDE ({NON_MEASURES})) AS DOUBLE) FROM profit_base),
l AS (SELECT * FROM (UNPIVOT f ON COLUMNS(* EXCLUDE (id, period, source, business_line, product, k, raw))
                     INTO NAME measure VALUE value) WHERE value <> 0),
c AS (SELECT l.id, l.period, l.measure, any_value(l.value) AS value, count(t.term_id) AS uses
      FROM l LEFT JOIN statement_chart t ON {TERM_COUNTS}
      GROUP BY l.id, l.period, l.measure)
SELECT period, measure, measure IN (SELECT measure FROM statement_chart WHERE measure IS NOT NULL) AS in_chart,
       count(*) FILTER (WHERE uses = 0) AS unused_rows, coalesce(sum(value) FILTER (WHERE uses = 0), 0) AS unused_amount,
       count(*) FILTER (WHERE uses > 1) AS reused_rows,
       coalesce(sum(value * (uses - 1)) FILTER (WHERE uses > 1), 0) AS reused_amount
FROM c WHERE uses <> 1 GROUP BY period, measure
"""
