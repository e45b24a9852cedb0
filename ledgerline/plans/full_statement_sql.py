"""Reference SQL (DuckDB) for the jobs on the full statement, computed term by term."""

from ledgerline.plans.lines_sql import PRODUCT_KEY, RAW_KEY, STATEMENT_COVERAGE_SQL, TERM_COUNTS, WATCHED_KEYS
from ledgerline.plans.profile_sql import NON_MEASURES
from ledgerline.plans.statement_sql import (
    ASSIGN_SEGMENT_SQL,
    CODE_KEY,
    SEGMENT_LOOKUP_BY_CODE_SQL,
    SEGMENT_LOOKUP_BY_TAX_SQL,
    TAX_KEY,
)

SPONSORED_KEY = CODE_KEY.replace(
    "merchant_code", "CASE WHEN source = 'MAIN' AND tax_id = '20990000171' THEN sponsored_code ELSE merchant_code END"
)
LATE = """(loaded_at >= make_timestamptz(period // 100, period % 100, 1, 0, 0, 0.0, 'UTC')
                       + INTERVAL 1 MONTH + INTERVAL 30 DAY)"""


def _amounts(where: str, merchant: str = CODE_KEY, late: str = "false") -> str:
    """CTEs: ``f`` the rows with their segment, ``a`` the signed amount of every row and term that counts on it."""
    return f"""
WITH by_code AS ({SEGMENT_LOOKUP_BY_CODE_SQL}), by_tax AS ({SEGMENT_LOOKUP_BY_TAX_SQL}),
f AS (SELECT r.*, CASE WHEN source = 'SUB' THEN '10.SUB' ELSE coalesce(c.segment, t.segment) END AS segment,
             coalesce(c.economic_group, t.economic_group, '-') AS economic_group
      FROM (SELECT row_number() OVER () AS id, *, {merchant} AS merchant, {TAX_KEY} AS tax_key, {PRODUCT_KEY} AS k,
                   {RAW_KEY} AS raw, {late} AS late FROM profit_base WHERE {where}) r
      LEFT JOIN by_code c ON r.merchant = c.key LEFT JOIN by_tax t ON r.tax_key = t.key),
m AS (SELECT id, period, source, business_line, product, k, raw, CAST(COLUMNS(* EXCLUDE (id, merchant, tax_key, k, raw, late,
             segment, economic_group, {NON_MEASURES})) AS DOUBLE) FROM f),
l AS (UNPIVOT m ON COLUMNS(* EXCLUDE (id, period, source, business_line, product, k, raw)) INTO NAME measure VALUE value),
a AS (SELECT l.id, t.line, t.hidden, t.switch, l.value * t.sign AS amount
      FROM l JOIN statement_chart t ON {TERM_COUNTS})"""


def _under(*codes: str) -> str:
    below = " OR ".join(f"starts_with(line, '{code}.')" for code in codes)
    return f"coalesce(sum(amount) FILTER (WHERE {below}), 0)"


GROSS = f"{_under('1.1', '2.1', '3.1')} - {_under('1.2', '2.2', '3.2')}"

MERCHANT_STATEMENT_SQL = f"""{_amounts('period = 202608', SPONSORED_KEY)}
SELECT period, source, merchant, segment, economic_group,
       {_under('1.1')} AS s_1_1, {_under('1.2')} AS s_1_2, {_under('2.1')} AS s_2_1, {_under('2.2')} AS s_2_2,
       {_under('3.1')} AS s_3_1, {_under('3.2')} AS s_3_2, {GROSS} AS gross_margin, {_under('4')} AS operating_expense,
       {GROSS} - {_under('4')} AS contribution_margin, {_under('5')} AS assigned_expense,
       {GROSS} - {_under('4', '5')} AS direct_margin
FROM f LEFT JOIN a USING (id) GROUP BY ALL
"""

# Codes of two or more parts above each line, and each line or subtotal with the subtotal right above it.
_CODES = """
lines AS (SELECT DISTINCT line, hidden, string_split(line, '.') AS parts FROM statement_chart),
above AS (SELECT line, hidden, parts, unnest(range(2, len(parts))) AS n FROM lines),
nodes AS (SELECT line AS code, hidden FROM lines UNION SELECT array_to_string(parts[:n], '.'), false FROM above),
edges AS (SELECT code, hidden, regexp_replace(code, '[.][0-9]+$', '') AS subtotal FROM nodes
          WHERE len(string_split(code, '.')) > 2)"""

STATEMENT_LINE_SUBTOTALS_SQL = f"""{_amounts('period = 202608')}, {_CODES},
g AS (SELECT DISTINCT period, source, segment FROM f),
s AS (SELECT period, source, segment, line, sum(amount) AS amount FROM f JOIN a USING (id) GROUP BY ALL),
c AS (SELECT g.period, g.source, g.segment, e.subtotal, e.code, e.hidden, coalesce(sum(s.amount), 0) AS amount
      FROM g CROSS JOIN edges e LEFT JOIN s ON g.period = s.period AND g.source IS NOT DISTINCT FROM s.source
        AND g.segment IS NOT DISTINCT FROM s.segment AND (s.line = e.code OR starts_with(s.line, e.code || '.'))
      GROUP BY ALL)
SELECT period, source, segment, subtotal, count(*)::INT AS children, sum(amount) AS amount,
       coalesce(sum(amount) FILTER (WHERE NOT hidden), 0) AS shown_amount,
       coalesce(sum(amount) FILTER (WHERE hidden), 0) AS hidden_amount, 0::DECIMAL(38,2) AS difference, true AS balanced
FROM c GROUP BY period, source, segment, subtotal
"""

_MONTH = "period BETWEEN 190001 AND 299912 AND period % 100 BETWEEN 1 AND 12"
# Every item as weights on lines: a line or subtotal takes the lines below it, a margin takes whole sections.
_WEIGHTS = """
section AS (SELECT *, left(line, 1) AS block, CASE WHEN parts[2] = '1' THEN 1 ELSE -1 END AS side FROM lines),
affiliation AS (SELECT DISTINCT line FROM statement_chart WHERE switch = 'AFFILIATION'),
cascade AS (SELECT * FROM (VALUES ('gross', '3'), ('contribution', '4'), ('direct', '5')) v(name, last)),
weights AS (
  SELECT n.code AS item, l.line, 1 AS weight FROM nodes n JOIN lines l ON l.line = n.code OR starts_with(l.line, n.code || '.')
  WHERE NOT n.hidden
  UNION ALL SELECT 'margin_' || block, line, side FROM section WHERE block <= '3'
  UNION ALL SELECT CASE block WHEN '4' THEN 'operating_expense' ELSE 'assigned_expense' END, line, 1
            FROM section WHERE block >= '4'
  UNION ALL SELECT name || suffix, line, CASE WHEN block <= '3' THEN side ELSE -1 END
            FROM section JOIN cascade ON block <= last CROSS JOIN (VALUES ('_margin'), ('_ex_affiliation')) s(suffix)
  UNION ALL SELECT name || '_ex_affiliation', line, 1 FROM affiliation CROSS JOIN cascade)"""

STATEMENT_RESTATEMENT_SQL = f"""{_amounts(_MONTH, late=LATE)}, {_CODES}, {_WEIGHTS},
late_months AS (SELECT DISTINCT period FROM f WHERE late),
s AS (SELECT period, late, line, sum(amount) AS amount FROM f JOIN a USING (id) GROUP BY ALL)
SELECT p.period, w.item, coalesce(sum(s.amount * w.weight) FILTER (WHERE NOT s.late), 0) AS closed_amount,
       coalesce(sum(s.amount * w.weight) FILTER (WHERE s.late), 0) AS late_amount
FROM late_months p CROSS JOIN weights w LEFT JOIN s ON s.period = p.period AND s.line = w.line GROUP BY p.period, w.item
"""

STATEMENT_YEAR_TO_DATE_SQL = f"""{_amounts('period BETWEEN 202501 AND 202608 AND ' + _MONTH)}, {_CODES}, {_WEIGHTS},
g AS (SELECT DISTINCT source, segment FROM f),
s AS (SELECT source, segment, period, line, sum(amount) AS amount FROM f JOIN a USING (id) GROUP BY ALL),
i AS (SELECT g.source, g.segment, w.item, s.period, s.amount * w.weight AS amount
      FROM g CROSS JOIN weights w LEFT JOIN s ON s.line = w.line
        AND s.source IS NOT DISTINCT FROM g.source AND s.segment IS NOT DISTINCT FROM g.segment)
SELECT source, segment, item,
       coalesce(sum(amount) FILTER (WHERE period = 202608), 0) AS month,
       coalesce(sum(amount) FILTER (WHERE period = 202607), 0) AS previous_month,
       coalesce(sum(amount) FILTER (WHERE period = 202508), 0) AS month_last_year,
       coalesce(sum(amount) FILTER (WHERE period BETWEEN 202601 AND 202608), 0) AS year_to_date,
       coalesce(sum(amount) FILTER (WHERE period BETWEEN 202501 AND 202508), 0) AS year_to_date_last_year,
       coalesce(sum(amount) FILTER (WHERE period BETWEEN 202509 AND 202608), 0) AS last_12_months
FROM i GROUP BY ALL
"""

# Cumulative amounts c per month and age k, written out for every age that the month has reached.
LATE_LOAD_ACCRUAL_SQL = f"""{_amounts(_MONTH + " AND loaded_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'")},
r AS (SELECT id, period, 2026 * 12 + 9 - (period // 100 * 12 + period % 100) AS reach,
             greatest(0, date_part('year', loaded_at AT TIME ZONE 'UTC') * 12 + date_part('month', loaded_at AT TIME ZONE 'UTC')
                         - (period // 100 * 12 + period % 100)) AS age FROM f),
items AS (SELECT unnest(['1.1', '1.2', '2.1', '2.2', '3.1', '3.2']) AS item),
sums AS (SELECT period, age, item, sum(amount) AS amount
         FROM r JOIN a USING (id) JOIN items ON starts_with(line, item || '.') GROUP BY ALL),
p AS (SELECT DISTINCT period, reach, item FROM r CROSS JOIN items WHERE reach >= 0),
c AS (SELECT p.period, p.reach, p.item, k, coalesce(sum(amount) FILTER (WHERE age <= k), 0) AS c
      FROM (SELECT *, unnest(range(0, reach + 1)) AS k FROM p) p LEFT JOIN sums USING (period, item) GROUP BY ALL),
factors AS (SELECT a.item, a.k, CASE WHEN sum(a.c) = 0 THEN 1 ELSE sum(b.c) / sum(a.c) END AS factor
            FROM c a JOIN c b ON a.period = b.period AND a.item = b.item AND b.k = a.k + 1 GROUP BY a.item, a.k),
growth AS (SELECT c.period, c.item, c.c AS known, coalesce(product(factor), 1) AS growth
           FROM c LEFT JOIN factors ON factors.item = c.item AND factors.k >= c.reach WHERE c.k = c.reach GROUP BY c.period, c.item, c.c)
SELECT period, item, known, known * growth AS expected, known * growth - known AS accrual FROM growth
"""

CLOSE_MONTH_SQL = f"""
WITH month AS (SELECT * FROM profit_base WHERE period = 202608),
segments AS ({ASSIGN_SEGMENT_SQL}), coverage AS ({STATEMENT_COVERAGE_SQL}),
found AS (
  SELECT 'orphan_products' AS "check", (SELECT count(DISTINCT (product, subproduct)) FROM month m
    WHERE product || '-' || subproduct IN ({WATCHED_KEYS})
      AND NOT EXISTS (FROM product_catalog c WHERE c.product = m.product AND c.subproduct = m.subproduct)) AS findings
  UNION ALL SELECT 'invalid_merchants', (SELECT count(*) FROM month WHERE ({CODE_KEY}) IS NULL)
  UNION ALL SELECT 'double_loads', (SELECT count(*) FROM month) - (SELECT count(*) FROM (SELECT DISTINCT * FROM month))
  UNION ALL SELECT 'no_segment', (SELECT count(*) FROM segments WHERE period = 202608 AND segment IS NULL)
  UNION ALL SELECT 'uncovered_measures',
    (SELECT count(*) FROM coverage WHERE period = 202608 AND in_chart AND unused_rows > 0)
  UNION ALL SELECT 'unbalanced_subtotals', 0)
SELECT "check", findings, findings = 0 AS passed FROM found
"""
