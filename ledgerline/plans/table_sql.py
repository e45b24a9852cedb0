"""Reference SQL (DuckDB dialect) for the table-maintaining jobs: what each table holds afterwards."""

from ledgerline.plans.profile_sql import _profile
from ledgerline.plans.statement_sql import MARGIN_BY_SEGMENT_SQL

# Rows written per period: every row with a valid YYYYMM month.
INGEST_FACT_SQL = """
SELECT period, count(*)::BIGINT AS rows FROM profit_base
WHERE period BETWEEN 190001 AND 299912 AND period % 100 BETWEEN 1 AND 12
GROUP BY period
"""

# The exported folder holds the full profile of every period.
EXPORT_PROFILE_SQL = _profile("source IS NULL OR source <> 'SUB'")

# After merging 202601..202608 (and 202608 again) the table equals their profile.
UPSERT_MONTHLY_PROFILE_SQL = _profile("period BETWEEN 202601 AND 202608 AND (source IS NULL OR source <> 'SUB')")

# After the refresh the table equals the margins of 202301..202608 from all rows.
INCREMENTAL_MARGIN_REFRESH_SQL = MARGIN_BY_SEGMENT_SQL.replace(
    "WHERE period BETWEEN 202608 AND 202608", "WHERE period BETWEEN 202301 AND 202608"
)
