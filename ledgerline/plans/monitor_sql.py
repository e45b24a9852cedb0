"""Reference SQL (DuckDB dialect) for the monitoring jobs.

The approximate jobs are compared with exact figures within their stated
error bounds; the clusters with an exact transitive closure.
"""

_CODE = "CASE WHEN regexp_full_match(trim(merchant_code), '[0-9]{1,18}') THEN CAST(trim(merchant_code) AS BIGINT) END"
_TAX = "CASE WHEN regexp_full_match(trim(tax_id), '[0-9]{1,18}') THEN CAST(trim(tax_id) AS BIGINT) END"

EXACT_DISTINCT_MERCHANTS_SQL = f"""
SELECT period, source, count(DISTINCT {_CODE})::BIGINT AS merchants FROM profit_base GROUP BY period, source
"""

MERCHANT_VOLUME_POPULATION_SQL = f"""
SELECT period, {_CODE} AS merchant, coalesce(sum(volume), 0)::DOUBLE AS volume
FROM profit_base WHERE {_CODE} IS NOT NULL GROUP BY 1, 2
"""

MERCHANT_COMPANY_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT code, tax FROM (
    SELECT {_CODE} AS code, {_TAX} AS tax FROM profit_base
    UNION ALL SELECT {_CODE} AS code, {_TAX} AS tax FROM segment_map)
  WHERE code IS NOT NULL AND tax IS NOT NULL),
reach(code, other) AS (
  SELECT DISTINCT code, code FROM e
  UNION
  SELECT e2.code, r.other FROM reach r JOIN e e1 ON r.code = e1.code JOIN e e2 ON e1.tax = e2.tax),
lab AS (SELECT code, min(other) AS cluster FROM reach GROUP BY code)
SELECT code AS merchant, cluster, count(*) OVER (PARTITION BY cluster)::BIGINT AS cluster_size FROM lab
"""
