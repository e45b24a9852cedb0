"""Reference SQL (DuckDB dialect) for the reconciliation jobs.

This form pairs measures from the catalogue, aggregates each side wide, turns
both into long form and joins the long forms: the straightforward way, kept
independent of the Spark plan (which joins wide and expands afterwards).
"""

_CODE_KEY = "CASE WHEN regexp_full_match(trim(merchant_code), '[0-9]{1,18}') THEN CAST(trim(merchant_code) AS BIGINT) END"
_PERIOD_INT = "CASE WHEN regexp_full_match(period, '[0-9]{6}') THEN CAST(period AS INT) END"
_KEYS = "period, source, merchant_code, terminal"

ALIGN_MEASURES_SQL = f"""
WITH l AS (SELECT column_name AS left_name, regexp_replace(lower(column_name), '[ _-]', '', 'g') AS loose
           FROM duckdb_columns() WHERE table_name = 'terminal_legacy'
             AND column_name NOT IN ('period', 'source', 'merchant_code', 'terminal')),
r AS (SELECT column_name AS right_name, substr(column_name, 5) AS measure,
             regexp_replace(substr(lower(column_name), 5), '[ _-]', '', 'g') AS loose
      FROM duckdb_columns() WHERE table_name = 'terminal_migrated'
        AND column_name NOT IN ('period', 'source', 'merchant_code', 'terminal'))
SELECT r.measure,
  CASE r.right_name WHEN 'mig_tasa_interc' THEN 't_interc' WHEN 'mig_ing_membresia_fee' THEN 'ing_fee_membresia'
       ELSE l.left_name END AS left_name,
  r.right_name,
  CASE WHEN r.right_name IN ('mig_tasa_interc', 'mig_ing_membresia_fee') THEN 'override'
       WHEN l.left_name IS NOT NULL THEN 'normalized' ELSE 'zero_fill' END AS pairing
FROM r LEFT JOIN l ON r.loose = l.loose
"""

UNPAIRED_MEASURES_SQL = """
WITH l AS (SELECT column_name AS name, regexp_replace(lower(column_name), '[ _-]', '', 'g') AS loose
           FROM duckdb_columns() WHERE table_name = 'terminal_legacy'
             AND column_name NOT IN ('period', 'source', 'merchant_code', 'terminal')),
r AS (SELECT column_name AS name,
             regexp_replace(regexp_replace(lower(column_name), '^mig_', ''), '[ _-]', '', 'g') AS loose
      FROM duckdb_columns() WHERE table_name = 'terminal_migrated'
        AND column_name NOT IN ('period', 'source', 'merchant_code', 'terminal'))
SELECT 'left' AS side, name FROM l WHERE loose NOT IN (SELECT loose FROM r)
UNION ALL
SELECT 'right' AS side, name FROM r WHERE loose NOT IN (SELECT loose FROM l)
"""


def _reconcile(left_where: str, right_where: str, source: str = "source", merchant: str = _CODE_KEY) -> str:
    return f"""
WITH pairs AS ({ALIGN_MEASURES_SQL}),
lw AS (SELECT period, {source} AS source, {merchant} AS merchant,
              CAST(coalesce(sum(COLUMNS(* EXCLUDE ({_KEYS}))), 0) AS DECIMAL(38,6))
       FROM terminal_legacy WHERE {left_where} GROUP BY 1, 2, 3),
rw AS (SELECT {_PERIOD_INT} AS period, {source} AS source, {merchant} AS merchant,
              CAST(coalesce(sum(COLUMNS(* EXCLUDE ({_KEYS}))), 0) AS DECIMAL(38,6))
       FROM terminal_migrated WHERE {right_where} GROUP BY 1, 2, 3),
ll AS (SELECT period, source, merchant, p.measure, v AS lv
       FROM (UNPIVOT lw ON COLUMNS(* EXCLUDE (period, source, merchant)) INTO NAME name VALUE v) u
       JOIN pairs p ON p.left_name = u.name
       UNION ALL
       SELECT period, source, merchant, p.measure, 0::DECIMAL(38,6) AS lv
       FROM (SELECT DISTINCT period, source, merchant FROM lw) k CROSS JOIN pairs p WHERE p.left_name IS NULL),
rl AS (SELECT period, source, merchant, p.measure, v AS rv
       FROM (UNPIVOT rw ON COLUMNS(* EXCLUDE (period, source, merchant)) INTO NAME name VALUE v) u
       JOIN pairs p ON p.right_name = u.name),
j AS (SELECT coalesce(ll.period, rl.period) AS period, coalesce(ll.source, rl.source) AS source,
             coalesce(ll.merchant, rl.merchant) AS merchant, coalesce(ll.measure, rl.measure) AS measure,
             ll.lv, rl.rv, ll.measure IS NOT NULL AS lh, rl.measure IS NOT NULL AS rh
      FROM ll FULL OUTER JOIN rl
        ON ll.period = rl.period AND ll.source = rl.source AND ll.merchant = rl.merchant AND ll.measure = rl.measure)
SELECT period, source, merchant, measure, lv AS left_value, rv AS right_value,
       (coalesce(lv, 0) - coalesce(rv, 0))::DECIMAL(38,6) AS difference,
       CASE WHEN lh AND rh THEN 'DIFFERENT' WHEN lh THEN 'LEFT_ONLY' ELSE 'RIGHT_ONLY' END AS status
FROM j WHERE abs(coalesce(lv, 0) - coalesce(rv, 0)) > 0.01
"""


RECONCILE_MERCHANTS_SQL = _reconcile("period = 202608", "period = '202608'")
RECONCILE_MERCHANTS_ALL_PERIODS_SQL = _reconcile("true", "true")
RECONCILE_MERCHANTS_CASE_INSENSITIVE_SQL = _reconcile(
    "period = 202608", "period = '202608'", source="upper(rtrim(source))"
)

# At the period and source grain every row shares one constant merchant placeholder.
RECONCILE_SOURCE_TOTALS_SQL = (
    "SELECT period, source, measure, left_value, right_value, difference, status FROM ("
    + _reconcile("period = 202608", "period = '202608'", merchant="0")
    + ")"
)

RECONCILE_SUMMARY_BY_MEASURE_SQL = f"""
WITH d AS ({RECONCILE_MERCHANTS_SQL})
SELECT measure,
       count(*) FILTER (WHERE status = 'DIFFERENT')::BIGINT AS different,
       count(*) FILTER (WHERE status = 'LEFT_ONLY')::BIGINT AS left_only,
       count(*) FILTER (WHERE status = 'RIGHT_ONLY')::BIGINT AS right_only,
       sum(abs(difference))::DECIMAL(38,6) AS total_abs_difference
FROM d GROUP BY measure
"""

RECONCILE_ROW_COUNTS_SQL = f"""
WITH l AS (SELECT period, source, count(*) AS n FROM terminal_legacy GROUP BY ALL),
r AS (SELECT {_PERIOD_INT} AS period, source, count(*) AS n FROM terminal_migrated GROUP BY ALL)
SELECT coalesce(l.period, r.period) AS period, coalesce(l.source, r.source) AS source,
       coalesce(l.n, 0)::BIGINT AS left_rows, coalesce(r.n, 0)::BIGINT AS right_rows,
       (coalesce(l.n, 0) - coalesce(r.n, 0))::BIGINT AS row_difference
FROM l FULL OUTER JOIN r ON l.period IS NOT DISTINCT FROM r.period AND l.source IS NOT DISTINCT FROM r.source
"""

TERMINAL_KEY_DUPLICATES_SQL = """
SELECT period, source, merchant_code, terminal, count(*)::BIGINT AS rows
FROM terminal_legacy GROUP BY ALL HAVING count(*) >= 2
"""

# The terminals behind each merchant-level difference; a one-sided difference looks at its side only.
EXPLAIN_MERCHANT_DIFFERENCES_SQL = f"""
WITH d AS ({RECONCILE_MERCHANTS_SQL}),
pairs AS ({ALIGN_MEASURES_SQL}),
lw AS (SELECT period, source, {_CODE_KEY} AS merchant, terminal,
              CAST(coalesce(sum(COLUMNS(* EXCLUDE ({_KEYS}))), 0) AS DECIMAL(38,6))
       FROM terminal_legacy WHERE period = 202608 GROUP BY 1, 2, 3, 4),
rw AS (SELECT {_PERIOD_INT} AS period, source, {_CODE_KEY} AS merchant, terminal,
              CAST(coalesce(sum(COLUMNS(* EXCLUDE ({_KEYS}))), 0) AS DECIMAL(38,6))
       FROM terminal_migrated WHERE period = '202608' GROUP BY 1, 2, 3, 4),
t AS (SELECT 'LEFT_ONLY' AS side, source, merchant, terminal, p.measure, v
      FROM (UNPIVOT lw ON COLUMNS(* EXCLUDE (period, source, merchant, terminal)) INTO NAME name VALUE v) u
      JOIN pairs p ON p.left_name = u.name
      UNION ALL
      SELECT 'LEFT_ONLY', source, merchant, terminal, p.measure, 0 FROM lw CROSS JOIN pairs p WHERE p.left_name IS NULL
      UNION ALL
      SELECT 'RIGHT_ONLY', source, merchant, terminal, p.measure, v
      FROM (UNPIVOT rw ON COLUMNS(* EXCLUDE (period, source, merchant, terminal)) INTO NAME name VALUE v) u
      JOIN pairs p ON p.right_name = u.name),
x AS (SELECT d.period, d.source, d.merchant, d.measure, d.status, t.terminal,
             max(v) FILTER (WHERE side = 'LEFT_ONLY') AS left_value, max(v) FILTER (WHERE side = 'RIGHT_ONLY') AS right_value
      FROM d JOIN t ON d.measure = t.measure AND d.source IS NOT DISTINCT FROM t.source
                   AND d.merchant IS NOT DISTINCT FROM t.merchant AND d.status IN ('DIFFERENT', t.side)
      GROUP BY ALL)
SELECT period, source, merchant, measure, status, terminal, left_value, right_value,
       coalesce(left_value, 0) - coalesce(right_value, 0) AS difference
FROM x WHERE coalesce(left_value, 0) <> coalesce(right_value, 0)
"""

VALIDATE_MIGRATION_SQL = f"""
WITH stored AS ({RECONCILE_MERCHANTS_SQL}), pairs AS ({ALIGN_MEASURES_SQL}),
d AS (SELECT * FROM stored WHERE measure <> 'money_send_var_cost'),
lw AS (SELECT source, sum(COLUMNS(* EXCLUDE ({_KEYS}))) FROM terminal_legacy WHERE period = 202608 GROUP BY source),
rw AS (SELECT source, sum(COLUMNS(* EXCLUDE ({_KEYS}))) FROM terminal_migrated WHERE period = '202608' GROUP BY source),
totals AS (
    SELECT source, measure, v FROM (UNPIVOT lw ON COLUMNS(* EXCLUDE source) INTO NAME name VALUE v) u JOIN pairs p ON p.left_name = u.name
    UNION ALL
    SELECT source, measure, -v FROM (UNPIVOT rw ON COLUMNS(* EXCLUDE source) INTO NAME name VALUE v) u JOIN pairs p ON p.right_name = u.name),
found AS (
    SELECT 'unpaired_columns' AS "check",
           (SELECT count(*) FROM pairs WHERE left_name IS NULL AND right_name <> 'mig_money_send_var_cost')
           + (SELECT count(*) FROM duckdb_columns() WHERE table_name = 'terminal_legacy'
                AND column_name NOT IN ('period', 'source', 'merchant_code', 'terminal')
                AND column_name NOT IN (SELECT left_name FROM pairs WHERE left_name IS NOT NULL)) AS findings
    UNION ALL SELECT 'repeated_keys', count(*) FROM ({TERMINAL_KEY_DUPLICATES_SQL}) WHERE period = 202608
    UNION ALL SELECT 'row_counts', count(*) FROM ({RECONCILE_ROW_COUNTS_SQL}) WHERE period = 202608 AND row_difference <> 0
    UNION ALL SELECT 'source_totals', count(*) FROM (SELECT 1 FROM totals WHERE measure <> 'money_send_var_cost'
                                                     GROUP BY source, measure HAVING abs(sum(v)) > 0.01)
    UNION ALL SELECT 'different_merchants', count(*) FROM (SELECT DISTINCT source, merchant FROM d WHERE status = 'DIFFERENT')
    UNION ALL SELECT 'one_sided_merchants', count(*) FROM (SELECT DISTINCT source, merchant, status FROM d WHERE status <> 'DIFFERENT')
    UNION ALL SELECT 'material_differences', count(*) FROM d WHERE abs(difference) > 1)
SELECT "check", findings, findings = 0 AS passed FROM found
"""
