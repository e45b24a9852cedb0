"""Each job against its reference SQL on DuckDB, on the sample tables and on the odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from sample_tables import duck_views, scale_dir
from ledgerline.plans import (
    full_statement_jobs,
    full_statement_sql,
    lines_jobs,
    lines_sql,
    merchant_change_jobs,
    merchant_change_sql,
    monitor_jobs,
    monitor_sql,
    profile_jobs,
    profile_sql,
    quality_jobs,
    reconcile_jobs,
    reconcile_sql,
    statement_jobs,
    statement_sql,
    table_jobs,
    table_sql,
)

CASES = {
    "segment_lookup_by_code": (statement_jobs.segment_lookup_by_code, statement_sql.SEGMENT_LOOKUP_BY_CODE_SQL),
    "segment_lookup_by_tax": (statement_jobs.segment_lookup_by_tax, statement_sql.SEGMENT_LOOKUP_BY_TAX_SQL),
    "assign_segment": (statement_jobs.assign_segment, statement_sql.ASSIGN_SEGMENT_SQL),
    "margin_by_segment": (statement_jobs.margin_by_segment, statement_sql.MARGIN_BY_SEGMENT_SQL),
    "margin_by_segment_cash_view": (statement_jobs.margin_by_segment_cash_view,
                                    statement_sql.MARGIN_BY_SEGMENT_CASH_VIEW_SQL),
    "margin_by_segment_no_affiliation": (statement_jobs.margin_by_segment_no_affiliation,
                                         statement_sql.MARGIN_BY_SEGMENT_NO_AFFILIATION_SQL),
    "margins_ex_affiliation": (statement_jobs.margins_with_affiliation_added_back,
                               statement_sql.MARGINS_EX_AFFILIATION_SQL),
    "margin_for_economic_group": (statement_jobs.margin_for_economic_group, statement_sql.MARGIN_FOR_ECONOMIC_GROUP_SQL),
    "margin_by_lookup_split": (statement_jobs.margin_by_lookup_split, statement_sql.MARGIN_BY_LOOKUP_SPLIT_SQL),
    "economic_group_margin": (statement_jobs.economic_group_margin, statement_sql.ECONOMIC_GROUP_MARGIN_SQL),
    "source_kpis": (statement_jobs.source_kpis, statement_sql.SOURCE_KPIS_SQL),
    "activity_kpis": (statement_jobs.activity_kpis, statement_sql.ACTIVITY_KPIS_SQL),
    "sign_indicators": (statement_jobs.sign_indicators, statement_sql.SIGN_INDICATORS_SQL),
    "scheme_fee_report": (statement_jobs.scheme_fee_report, statement_sql.SCHEME_FEE_REPORT_SQL),
    "scheme_fee_report_gross_up": (statement_jobs.scheme_fee_report_gross_up,
                                   statement_sql.SCHEME_FEE_REPORT_GROSS_UP_SQL),
    "segment_margin_trend": (statement_jobs.segment_margin_trend, statement_sql.SEGMENT_MARGIN_TREND_SQL),
    "top_merchants_by_margin": (statement_jobs.top_merchants_by_margin, statement_sql.TOP_MERCHANTS_BY_MARGIN_SQL),
    "merchant_statement": (full_statement_jobs.merchant_statement, full_statement_sql.MERCHANT_STATEMENT_SQL),
    "statement_line_subtotals": (full_statement_jobs.statement_line_subtotals,
                                 full_statement_sql.STATEMENT_LINE_SUBTOTALS_SQL),
    "statement_restatement": (full_statement_jobs.statement_restatement, full_statement_sql.STATEMENT_RESTATEMENT_SQL),
    "close_month": (full_statement_jobs.close_month, full_statement_sql.CLOSE_MONTH_SQL),
    "product_key_mix": (lines_jobs.product_key_mix, lines_sql.PRODUCT_KEY_MIX_SQL),
    "product_revenue_routes": (lines_jobs.product_revenue_routes, lines_sql.PRODUCT_REVENUE_ROUTES_SQL),
    "effective_dated_lines": (lines_jobs.effective_dated_lines, lines_sql.EFFECTIVE_DATED_LINES_SQL),
    "period_reclassification": (lines_jobs.period_reclassification, lines_sql.PERIOD_RECLASSIFICATION_SQL),
    "contra_lines": (lines_jobs.contra_lines, lines_sql.CONTRA_LINES_SQL),
    "sponsored_merchant_totals": (lines_jobs.sponsored_merchant_totals, lines_sql.SPONSORED_MERCHANT_TOTALS_SQL),
    "invalid_key_totals": (quality_jobs.invalid_key_totals, lines_sql.INVALID_KEY_TOTALS_SQL),
    "orphan_product_keys": (quality_jobs.orphan_product_keys, lines_sql.ORPHAN_PRODUCT_KEYS_SQL),
    "fact_quality_report": (quality_jobs.fact_quality_report, lines_sql.FACT_QUALITY_REPORT_SQL),
    "statement_coverage": (quality_jobs.statement_coverage, lines_sql.STATEMENT_COVERAGE_SQL),
    "duplicate_load_check": (quality_jobs.duplicate_load_check, lines_sql.DUPLICATE_LOAD_CHECK_SQL),
    "profile_all_measures": (profile_jobs.profile_all_measures, profile_sql.PROFILE_ALL_MEASURES_SQL),
    "profile_for_merchants": (profile_jobs.profile_for_merchants, profile_sql.PROFILE_FOR_MERCHANTS_SQL),
    "profile_selected_measures": (profile_jobs.profile_selected_measures, profile_sql.PROFILE_SELECTED_MEASURES_SQL),
    "resolve_measures_report": (profile_jobs.resolve_measures_report, profile_sql.RESOLVE_MEASURES_REPORT_SQL),
    "profile_with_sponsored_key": (profile_jobs.profile_with_sponsored_key, profile_sql.PROFILE_WITH_SPONSORED_KEY_SQL),
    "profile_period_totals": (profile_jobs.profile_period_totals, profile_sql.PROFILE_PERIOD_TOTALS_SQL),
    "profile_size": (profile_jobs.profile_size, profile_sql.PROFILE_SIZE_SQL),
    "measure_audit": (profile_jobs.measure_audit, profile_sql.MEASURE_AUDIT_SQL),
    "first_n_merchants": (profile_jobs.first_n_merchants, profile_sql.FIRST_N_MERCHANTS_SQL),
    "pivot_profile": (profile_jobs.pivot_profile, profile_sql.PIVOT_PROFILE_SQL),
    "profile_month_over_month": (profile_jobs.profile_month_over_month, profile_sql.PROFILE_MONTH_OVER_MONTH_SQL),
    "reconcile_merchants": (reconcile_jobs.reconcile_merchants, reconcile_sql.RECONCILE_MERCHANTS_SQL),
    "explain_merchant_differences": (reconcile_jobs.explain_merchant_differences,
                                     reconcile_sql.EXPLAIN_MERCHANT_DIFFERENCES_SQL),
    "reconcile_merchants_all_periods": (reconcile_jobs.reconcile_merchants_all_periods,
                                        reconcile_sql.RECONCILE_MERCHANTS_ALL_PERIODS_SQL),
    "reconcile_merchants_case_insensitive": (reconcile_jobs.reconcile_merchants_case_insensitive,
                                             reconcile_sql.RECONCILE_MERCHANTS_CASE_INSENSITIVE_SQL),
    "reconcile_source_totals": (reconcile_jobs.reconcile_source_totals, reconcile_sql.RECONCILE_SOURCE_TOTALS_SQL),
    "reconcile_summary_by_measure": (reconcile_jobs.reconcile_summary_by_measure,
                                     reconcile_sql.RECONCILE_SUMMARY_BY_MEASURE_SQL),
    "align_measures": (reconcile_jobs.align_measures, reconcile_sql.ALIGN_MEASURES_SQL),
    "unpaired_measures": (reconcile_jobs.unpaired_measures, reconcile_sql.UNPAIRED_MEASURES_SQL),
    "reconcile_row_counts": (reconcile_jobs.reconcile_row_counts, reconcile_sql.RECONCILE_ROW_COUNTS_SQL),
    "terminal_key_duplicates": (reconcile_jobs.terminal_key_duplicates, reconcile_sql.TERMINAL_KEY_DUPLICATES_SQL),
    "merchant_company_clusters": (monitor_jobs.merchant_company_clusters, monitor_sql.MERCHANT_COMPANY_CLUSTERS_SQL),
    "ingest_fact": (table_jobs.ingest_fact, table_sql.INGEST_FACT_SQL),
    "export_profile": (table_jobs.export_profile, table_sql.EXPORT_PROFILE_SQL),
    "upsert_monthly_profile": (table_jobs.upsert_monthly_profile, table_sql.UPSERT_MONTHLY_PROFILE_SQL),
    "incremental_margin_refresh": (table_jobs.incremental_margin_refresh, table_sql.INCREMENTAL_MARGIN_REFRESH_SQL),
    "unusual_merchant_months": (merchant_change_jobs.unusual_merchant_months, merchant_change_sql.UNUSUAL_MERCHANT_MONTHS_SQL),
    "margin_change_causes": (merchant_change_jobs.margin_change_causes, merchant_change_sql.MARGIN_CHANGE_CAUSES_SQL),
    "cohort_payback": (merchant_change_jobs.cohort_payback, merchant_change_sql.COHORT_PAYBACK_SQL),
    "statement_year_to_date": (full_statement_jobs.statement_year_to_date, full_statement_sql.STATEMENT_YEAR_TO_DATE_SQL),
    "late_load_accrual": (full_statement_jobs.late_load_accrual, full_statement_sql.LATE_LOAD_ACCRUAL_SQL),
    "validate_migration": (reconcile_jobs.validate_migration, reconcile_sql.VALIDATE_MIGRATION_SQL),
}
ORDERED = {"scheme_fee_report", "scheme_fee_report_gross_up"}
# The odd tables are small; the slow table jobs run on the sample tables only.
SAMPLE_ONLY = {"upsert_monthly_profile", "incremental_margin_refresh", "export_profile"}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, folder):
    if folder == "odd" and name in SAMPLE_ONLY:
        pytest.skip("covered on the sample tables")
    job, sql = CASES[name]
    base = scale_dir(folder)
    expected = duck_views(base).sql(sql).fetchall()
    assert_same_rows(job(spark, base), expected, ordered=name in ORDERED)
