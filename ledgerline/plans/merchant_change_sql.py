"""Reference SQL (DuckDB) for the jobs on how merchants change, computed from the statement's single terms."""

from ledgerline.plans.full_statement_sql import GROSS, SPONSORED_KEY, _amounts, _under

UNUSUAL_MERCHANT_MONTHS_SQL = f"""{_amounts('period BETWEEN 190001 AND 299912 AND period % 100 BETWEEN 1 AND 12', SPONSORED_KEY)},
margins AS (SELECT period, merchant, {GROSS} - {_under('4', '5')} AS direct_margin FROM f LEFT JOIN a USING (id) GROUP BY ALL),
totals AS (
    SELECT period, merchant, coalesce(sum(volume), 0) AS volume, coalesce(sum(total_commission), 0) AS total_commission,
           any_value(direct_margin) AS direct_margin
    FROM f JOIN margins USING (period, merchant) GROUP BY ALL),
cents AS (
    SELECT period, period // 100 * 12 + period % 100 AS month, merchant, measure, round(round(value, 2) * 100) AS value
    FROM (SELECT period, merchant, volume::DOUBLE AS volume, total_commission::DOUBLE AS total_commission, direct_margin FROM totals)
    UNPIVOT (value FOR measure IN (volume, total_commission, direct_margin))),
history AS (
    SELECT n.period, n.merchant, n.measure, n.value, list(h.value) AS past, list_median(past) AS typical
    FROM cents n JOIN cents h ON n.merchant = h.merchant AND n.measure = h.measure AND h.month BETWEEN n.month - 12 AND n.month - 1
    GROUP BY ALL HAVING count(*) >= 6),
spreads AS (SELECT *, list_median(list_transform(past, lambda x: abs(x - typical))) AS spread FROM history)
SELECT period, merchant, measure, value / 100 AS value, typical / 100 AS typical, spread / 100 AS spread, len(past)::INT AS history_months
FROM spreads WHERE abs(value - typical) > 5 * spread
"""

MARGIN_CHANGE_CAUSES_SQL = f"""{_amounts('period IN (202607, 202608)', SPONSORED_KEY)},
margins AS (SELECT period, source, segment, merchant, {GROSS} AS margin FROM f LEFT JOIN a USING (id) GROUP BY ALL),
volumes AS (SELECT period, source, segment, merchant, coalesce(sum(volume), 0)::DOUBLE AS volume FROM f GROUP BY ALL),
both_months AS (
    SELECT coalesce(p.source, q.source) AS source, coalesce(p.segment, q.segment) AS segment, p.found AS n, q.found AS n0,
           coalesce(p.volume, 0) AS v, coalesce(q.volume, 0) AS v0, coalesce(p.margin, 0) AS m, coalesce(q.margin, 0) AS m0
    FROM (SELECT m.*, volume, true AS found FROM margins m JOIN volumes v ON m.period = v.period AND m.merchant IS NOT DISTINCT FROM v.merchant
            AND m.source IS NOT DISTINCT FROM v.source AND m.segment IS NOT DISTINCT FROM v.segment WHERE m.period = 202608) p
    FULL JOIN (SELECT m.*, volume, true AS found FROM margins m JOIN volumes v ON m.period = v.period AND m.merchant IS NOT DISTINCT FROM v.merchant
            AND m.source IS NOT DISTINCT FROM v.source AND m.segment IS NOT DISTINCT FROM v.segment WHERE m.period = 202607) q
      ON coalesce(p.source, '?') = coalesce(q.source, '?') AND coalesce(p.segment, '?') = coalesce(q.segment, '?')
     AND coalesce(p.merchant, -1) = coalesce(q.merchant, -1)),
kept AS (SELECT source, segment, sum(v) / sum(v0) AS g FROM both_months WHERE n AND n0 AND v > 0 AND v0 > 0 GROUP BY ALL),
b AS (SELECT b.*, g, n AND n0 AND v > 0 AND v0 > 0 AS k FROM both_months b
      LEFT JOIN kept ON b.source IS NOT DISTINCT FROM kept.source AND b.segment IS NOT DISTINCT FROM kept.segment)
SELECT source, segment, sum(m0) AS margin_before, sum(m) AS margin_after, sum(m) - sum(m0) AS change,
       coalesce(sum(m) FILTER (WHERE n0 IS NULL), 0) AS won, coalesce(-sum(m0) FILTER (WHERE n IS NULL), 0) AS lost,
       coalesce(sum(m0 * (g - 1)) FILTER (WHERE k), 0) AS volume_effect,
       coalesce(sum((v - g * v0) * m0 / v0) FILTER (WHERE k), 0) AS mix_effect,
       coalesce(sum(m - v * m0 / v0) FILTER (WHERE k), 0) AS price_effect,
       coalesce(sum(m - m0) FILTER (WHERE n AND n0 AND NOT k), 0) AS other_effect
FROM b GROUP BY ALL
"""

_MONTH_NUMBER = "({0} // 100 * 12 + {0} % 100)"
COHORT_PAYBACK_SQL = f"""{_amounts('period BETWEEN 190001 AND 299912 AND period % 100 BETWEEN 1 AND 12', SPONSORED_KEY)},
joined AS (SELECT merchant, min(period) AS cohort FROM f WHERE merchant IS NOT NULL GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS merchants FROM joined GROUP BY ALL),
months AS (
    SELECT cohort, {_MONTH_NUMBER.format('period')} - {_MONTH_NUMBER.format('cohort')} AS age, count(DISTINCT merchant) AS active,
           {_under('3.2.5', '3.2.9')} + coalesce(sum(amount) FILTER (WHERE line = '3.2.8'), 0) AS cost,
           {GROSS} - {_under('4')} + coalesce(sum(amount) FILTER (WHERE switch = 'AFFILIATION'), 0) AS margin
    FROM f JOIN joined USING (merchant) LEFT JOIN a USING (id) GROUP BY ALL),
grid AS (SELECT cohort, merchants, unnest(range(0, (SELECT max({_MONTH_NUMBER.format('period')}) FROM f WHERE merchant IS NOT NULL)
                                                   - {_MONTH_NUMBER.format('cohort')} + 1)) AS age FROM sizes)
SELECT cohort, age::INT AS age, merchants, coalesce(active, 0) AS active, coalesce(cost, 0) AS affiliation_cost, coalesce(margin, 0) AS margin,
       sum(coalesce(cost, 0)) OVER w AS cumulative_cost, sum(coalesce(months.margin, 0)) OVER w AS cumulative_margin,
       round(cumulative_margin, 2) >= round(cumulative_cost, 2) AS paid_back
FROM grid LEFT JOIN months USING (cohort, age) WINDOW w AS (PARTITION BY cohort ORDER BY age)
"""
