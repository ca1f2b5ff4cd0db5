"""Compare job output with independent DuckDB reference queries."""

import pytest

from gradewell.plans import (
    accounts,
    accounts_sql,
    factor_analysis,
    factor_analysis_sql,
    features,
    features_sql,
    marts,
    marts_sql,
    products,
    products_sql,
    rfm,
    rfm_history,
    rfm_history_sql,
    rfm_sql,
    targeting,
    targeting_sql,
)
from gradewell.streaming import sales, sales_sql

REFERENCE_SQL_BY_JOB = {
    rfm.rfm_segments: rfm_sql.RFM_SEGMENTS,
    rfm.segment_distribution: rfm_sql.SEGMENT_DISTRIBUTION,
    rfm.rfm_quantile_edges: rfm_sql.RFM_QUANTILE_EDGES,
    rfm.rfm_within_hospital_class: rfm_sql.RFM_WITHIN_HOSPITAL_CLASS,
    rfm_history.rfm_monthly_snapshots: rfm_history_sql.RFM_MONTHLY_SNAPSHOTS,
    rfm_history.segment_migration: rfm_history_sql.SEGMENT_MIGRATION,
    rfm_history.rfm_incremental_refresh: rfm_history_sql.RFM_INCREMENTAL_REFRESH,
    features.hospital_feature_master: features_sql.HOSPITAL_FEATURE_MASTER,
    marts.hospital_feature_mart: marts_sql.HOSPITAL_FEATURE_MART,
    marts.product_sales_mart: marts_sql.PRODUCT_SALES_MART,
    marts.equipment_status_mart: marts_sql.EQUIPMENT_STATUS_MART,
    marts.equipment_status_strict: marts_sql.EQUIPMENT_STATUS_STRICT,
    marts.analysis_bundle_catalog: marts_sql.ANALYSIS_BUNDLE_CATALOG,
    marts.key_integrity_audit: marts_sql.KEY_INTEGRITY_AUDIT,
    accounts.client_master_upsert: accounts_sql.CLIENT_MASTER,
    accounts.client_grade_history: accounts_sql.CLIENT_GRADE_HISTORY,
    accounts.revenue_by_grade_at_sale: accounts_sql.REVENUE_BY_GRADE_AT_SALE,
    accounts.client_profile: accounts_sql.CLIENT_PROFILE,
    accounts.client_grade_review: accounts_sql.CLIENT_GRADE_REVIEW,
    targeting.churn_risk_clients: targeting_sql.CHURN_RISK_CLIENTS,
    targeting.client_cohort_retention: targeting_sql.CLIENT_COHORT_RETENTION,
    targeting.growth_potential_clients: targeting_sql.GROWTH_POTENTIAL_CLIENTS,
    targeting.prospect_hospitals: targeting_sql.PROSPECT_HOSPITALS,
    targeting.lookalike_clients: targeting_sql.LOOKALIKE_CLIENTS,
    targeting.area_market_penetration: targeting_sql.AREA_MARKET_PENETRATION,
    products.segment_top_products: products_sql.SEGMENT_TOP_PRODUCTS,
    products.equipment_category_revenue: products_sql.EQUIPMENT_CATEGORY_REVENUE,
    products.product_monthly_margin: products_sql.PRODUCT_MONTHLY_MARGIN,
    products.consumable_cross_sell_gaps: products_sql.CONSUMABLE_CROSS_SELL_GAPS,
    factor_analysis.grade_segment_crosstab: factor_analysis_sql.GRADE_SEGMENT_CROSSTAB,
    factor_analysis.amount_box_summary: factor_analysis_sql.AMOUNT_BOX_SUMMARY,
    factor_analysis.revenue_box_by_grade: factor_analysis_sql.REVENUE_BOX_BY_GRADE,
    sales.stream_rfm_metrics: sales_sql.RFM_METRICS,
    sales.stream_daily_sales: sales_sql.DAILY_SALES,
    sales.stream_sales_mart: marts_sql.PRICED_PRODUCTS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    tables.assert_matches(job(spark, tables.folder), REFERENCE_SQL_BY_JOB[job])
