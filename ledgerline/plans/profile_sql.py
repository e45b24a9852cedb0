"""Reference SQL (DuckDB dialect) for the profile jobs, over views named after the tables."""

MERCHANT_KEY = "CASE WHEN regexp_full_match(trim(merchant_code), '[0-9]{1,18}') THEN CAST(trim(merchant_code) AS BIGINT) END"

# Columns of the fact that are text, timestamps or numeric identifiers: never measures.
NON_MEASURES = (
    "period, source, merchant_code, sponsored_code, tax_id, product, subproduct, business_line, "
    "mcc, document_number, document_type, loaded_at"
)


def _profile(where: str, merchant: str = MERCHANT_KEY) -> str:
    return f"""
WITH f AS (SELECT period, {merchant} AS merchant, COLUMNS(* EXCLUDE ({NON_MEASURES}))
           FROM profit_base WHERE {where}),
t AS (SELECT period, merchant,
             CASE WHEN abs(sum(COLUMNS(* EXCLUDE (period, merchant)))) > 0
                  THEN CAST(sum(COLUMNS(* EXCLUDE (period, merchant))) AS DECIMAL(38,8)) END
      FROM f GROUP BY period, merchant)
SELECT period, merchant, measure, value
FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (period, merchant)) INTO NAME measure VALUE value)
"""


PROFILE_ALL_MEASURES_SQL = _profile("period = 202608 AND (source IS NULL OR source <> 'SUB')")

PROFILE_FOR_MERCHANTS_SQL = f"""
SELECT * FROM ({PROFILE_ALL_MEASURES_SQL}) WHERE merchant IN (300000000, 300000002, 500000017, 999999999)
"""

PROFILE_WITH_SPONSORED_KEY_SQL = _profile(
    "period = 202608 AND (source IS NULL OR source <> 'SUB')",
    merchant="""CASE WHEN regexp_full_match(trim(m_text), '[0-9]{1,18}') THEN CAST(trim(m_text) AS BIGINT) END""",
).replace(
    "FROM profit_base WHERE",
    "FROM (SELECT *, CASE WHEN source = 'MAIN' AND tax_id = '20990000171' THEN sponsored_code "
    "ELSE merchant_code END AS m_text FROM profit_base) WHERE",
).replace(f"COLUMNS(* EXCLUDE ({NON_MEASURES}))", f"COLUMNS(* EXCLUDE ({NON_MEASURES}, m_text))")

PROFILE_SELECTED_MEASURES_SQL = f"""
WITH f AS (SELECT period, {MERCHANT_KEY} AS merchant, volume, total_commission, acquirer_commission,
                  fee_sa_var_01, fee_sb_ticket_01, comm_01, card_share_rate
           FROM profit_base WHERE period = 202608 AND (source IS NULL OR source <> 'SUB')),
t AS (SELECT period, merchant,
             CASE WHEN abs(sum(COLUMNS(* EXCLUDE (period, merchant)))) > 0
                  THEN CAST(sum(COLUMNS(* EXCLUDE (period, merchant))) AS DECIMAL(38,8)) END
      FROM f GROUP BY period, merchant)
SELECT period, merchant, measure, value
FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (period, merchant)) INTO NAME measure VALUE value)
"""

PROFILE_PERIOD_TOTALS_SQL = """
WITH t AS (
  SELECT period,
         CASE WHEN sum(COLUMNS('^(total_commission|acquirer_commission|comm_[0-9]{2})$')) <> 0
              THEN CAST(sum(COLUMNS('^(total_commission|acquirer_commission|comm_[0-9]{2})$')) AS DECIMAL(38,8)) END
  FROM profit_base WHERE source IS NULL OR source <> 'SUB' GROUP BY period)
SELECT period, measure, value FROM (UNPIVOT t ON COLUMNS(* EXCLUDE (period)) INTO NAME measure VALUE value)
"""

PROFILE_SIZE_SQL = f"""
SELECT count(DISTINCT {MERCHANT_KEY})::BIGINT AS merchants, 390::INT AS measures,
       (count(DISTINCT {MERCHANT_KEY}) * 390)::BIGINT AS estimated_rows
FROM profit_base WHERE period = 202608 AND (source IS NULL OR source <> 'SUB')
"""

FIRST_N_MERCHANTS_SQL = f"""
WITH p AS ({PROFILE_ALL_MEASURES_SQL}),
g AS (SELECT DISTINCT period, {MERCHANT_KEY} AS merchant
      FROM profit_base WHERE period = 202608 AND (source IS NULL OR source <> 'SUB')
      ORDER BY merchant ASC NULLS FIRST, period ASC LIMIT 500)
SELECT p.* FROM p JOIN g ON p.period = g.period AND p.merchant IS NOT DISTINCT FROM g.merchant
"""

PIVOT_PROFILE_SQL = f"""
WITH p AS ({PROFILE_ALL_MEASURES_SQL})
SELECT measure,
  coalesce(sum(value) FILTER (WHERE merchant = 300000000), 0)::DECIMAL(38,8) AS m_300000000,
  coalesce(sum(value) FILTER (WHERE merchant = 300000001), 0)::DECIMAL(38,8) AS m_300000001,
  coalesce(sum(value) FILTER (WHERE merchant = 300000002), 0)::DECIMAL(38,8) AS m_300000002
FROM p WHERE merchant IN (300000000, 300000001, 300000002) GROUP BY measure
"""

PROFILE_MONTH_OVER_MONTH_SQL = f"""
WITH p AS ({_profile("source IS NULL OR source <> 'SUB'")}),
q AS (SELECT * FROM p WHERE merchant IS NOT NULL),
cur AS (SELECT period, merchant, measure, value FROM q),
prev AS (SELECT CASE WHEN period % 100 = 12 THEN period + 89 ELSE period + 1 END AS period,
                merchant, measure, value AS previous_value FROM q),
j AS (SELECT coalesce(cur.period, prev.period) AS period, coalesce(cur.merchant, prev.merchant) AS merchant,
             coalesce(cur.measure, prev.measure) AS measure, prev.previous_value, cur.value
      FROM cur FULL OUTER JOIN prev
        ON cur.period = prev.period AND cur.merchant = prev.merchant AND cur.measure = prev.measure)
SELECT period, merchant, measure, previous_value, value,
       (coalesce(value, 0) - coalesce(previous_value, 0))::DECIMAL(38,8) AS change
FROM j
WHERE period BETWEEN 202302 AND 202608 AND abs(coalesce(value, 0) - coalesce(previous_value, 0)) > 0.01
"""

MEASURE_AUDIT_SQL = """
WITH cols AS (
  SELECT column_index AS position, column_name AS measure,
         CASE WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'BIGINT' THEN 'bigint'
              WHEN data_type = 'FLOAT' THEN 'float' WHEN data_type = 'DOUBLE' THEN 'double'
              ELSE lower(data_type) END AS data_type
  FROM duckdb_columns() WHERE table_name = 'profit_base'
    AND data_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'DECIMAL(18,2)', 'DECIMAL(19,4)')
    AND column_name NOT IN ('period', 'mcc', 'document_number', 'document_type')),
nn AS (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (period, source, merchant_code, sponsored_code, tax_id, product,
                        subproduct, business_line, mcc, document_number, document_type, loaded_at)))
                FROM profit_base WHERE period = 202608 AND (source IS NULL OR source <> 'SUB'))
       ON COLUMNS(*) INTO NAME measure VALUE non_null_rows),
nz AS (UNPIVOT (SELECT count(nullif(COLUMNS(* EXCLUDE (period, source, merchant_code, sponsored_code, tax_id,
                        product, subproduct, business_line, mcc, document_number, document_type, loaded_at)), 0))
                FROM profit_base WHERE period = 202608 AND (source IS NULL OR source <> 'SUB'))
       ON COLUMNS(*) INTO NAME measure VALUE non_zero_rows)
SELECT cols.position::INT AS position, cols.measure, cols.data_type,
       nn.non_null_rows::BIGINT AS non_null_rows, nz.non_zero_rows::BIGINT AS non_zero_rows
FROM cols JOIN nn USING (measure) JOIN nz USING (measure)
"""

RESOLVE_MEASURES_REPORT_SQL = """
WITH req(ordinal, requested) AS (VALUES (0, 'Volume'), (1, 'total-commission'), (2, 'ACQUIRER COMMISSION'),
       (3, 'fee_sa_var_01'), (4, 'Fee SB Ticket 01'), (5, 'comm 01'), (6, 'card_share_rate'), (7, 'source'), (8, 'nope')),
cols AS (
  SELECT column_name AS name,
         regexp_replace(lower(column_name), '[\\s_-]+', '', 'g') AS loose,
         data_type IN ('INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE', 'DECIMAL(18,2)', 'DECIMAL(19,4)')
           AND column_name NOT IN ('period', 'mcc', 'document_number', 'document_type') AS is_measure
  FROM duckdb_columns() WHERE table_name = 'profit_base'),
m AS (SELECT r.ordinal, r.requested, c.name, c.is_measure
      FROM req r LEFT JOIN cols c ON regexp_replace(lower(r.requested), '[\\s_-]+', '', 'g') = c.loose)
SELECT requested, name AS measure, 'resolved' AS status FROM m WHERE is_measure
UNION ALL
SELECT requested, NULL AS measure,
       CASE WHEN count(name) > 0 THEN 'not_numeric' ELSE 'missing' END AS status
FROM m GROUP BY ordinal, requested HAVING NOT coalesce(bool_or(is_measure), false)
"""
