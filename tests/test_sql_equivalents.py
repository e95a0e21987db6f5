"""Check that each analysis with an exact result matches its SQL equivalent on typical, dirty and empty tables."""

import pytest

from patronage.plans import (
    articles,
    articles_sql,
    contacts,
    contacts_sql,
    customers,
    customers_sql,
    features,
    features_sql,
    files,
    files_sql,
    invoices,
    invoices_sql,
    response,
    response_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.comparing import assert_matches_sql

SQL_EQUIVALENTS = {
    files.invoice_csv_read: files_sql.INVOICE_RECORDS,
    files.invoice_csv_audit: files_sql.INVOICE_FILE_AUDIT,
    files.contact_csv_infer_types: files_sql.CONTACT_COLUMN_TYPES,
    files.contact_csv_load: files_sql.ACCEPTED_CONTACT_RECORDS,
    files.invoice_file_intake_job: files_sql.INVOICE_FILE_ORIGINALS,
    files.contact_inferred_load_job: files_sql.CONTACT_VALUES_BY_TYPE,
    articles.basket_rules_job: articles_sql.BASKET_RULES,
    articles.rfm_net_of_returns: articles_sql.MEASURES_NET_OF_RETURNS,
    files.retail_country_report_job: files_sql.FIRST_COUNTRIES_BY_NAME,
    invoices.invoice_lines_typed: invoices_sql.TYPED_LINES,
    invoices.invoice_lines_screen: invoices_sql.TOTALS_BY_VALIDATION_STATUS,
    invoices.invoice_lines_distinct: invoices_sql.DISTINCT_LINES,
    invoices.invoice_lines_preview: invoices_sql.EARLIEST_LINES,
    invoices.invoice_describe: invoices_sql.COLUMN_STATISTICS,
    invoices.retail_overview: invoices_sql.OVERVIEW,
    invoices.invoice_date_orders: invoices_sql.LINES_BY_DATE_ORDER,
    invoices.country_totals: invoices_sql.TOTALS_BY_COUNTRY,
    invoices.top_countries_by_customers: invoices_sql.TOP_COUNTRIES_BY_CUSTOMERS,
    invoices.lines_at_last_purchase_times: invoices_sql.LINES_AT_LATEST_TIMES,
    invoices.lines_with_customer_totals: invoices_sql.LINES_WITH_CUSTOMER_TOTALS,
    customers.rfm_history: customers_sql.WHOLE_HISTORY_MEASURES,
    customers.rfm_latest: customers_sql.MEASURES_AT_LATEST_TIMES,
    customers.rfm_monthly_snapshots: customers_sql.MONTHLY_MEASURES,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    customers.rfm_quintile_scores: customers_sql.QUINTILE_SCORES,
    customers.rfm_scaled: customers_sql.SCALED_MEASURES,
    customers.customer_spend_ranking: customers_sql.SPEND_RANKING,
    customers.customer_returns: customers_sql.RETURNS_BY_CUSTOMER,
    segments.segment_assign_saved: segments_sql.STANDARD_SEGMENTS,
    segments.segment_density_grid: segments_sql.DENSITY_GRID,
    segments.segment_migration: segments_sql.SEGMENT_MIGRATION,
    segments.segment_top_products: segments_sql.TOP_PRODUCTS_BY_SEGMENT,
    contacts.campaign_extract: contacts_sql.CURRENT_CAMPAIGN,
    contacts.client_extract_by_outcome: contacts_sql.DECIDED_CLIENTS,
    contacts.days_since_contact: contacts_sql.DAYS_BEFORE_CAMPAIGN_END,
    contacts.next_attempt_number: contacts_sql.NEXT_ATTEMPTS,
    contacts.contact_sample: contacts_sql.SAMPLED_CONTACTS,
    contacts.train_test_split: contacts_sql.SPLIT_ASSIGNMENTS,
    contacts.outcome_profile_job: contacts_sql.OUTCOME_PROFILE,
    contacts.contact_describe_by_outcome: contacts_sql.NUMBER_STATISTICS_BY_OUTCOME,
    contacts.category_shares_by_outcome: contacts_sql.CATEGORY_SHARES,
    contacts.feature_label_association: contacts_sql.ASSOCIATION_WITH_OUTCOME,
    contacts.response_by_month_and_attempt: contacts_sql.RESPONSE_BY_MONTH_AND_ATTEMPT,
    contacts.category_drift: contacts_sql.CATEGORY_DRIFT,
    features.category_index_by_frequency: features_sql.INDEXES_BY_FREQUENCY,
    features.category_index_alphabetical: features_sql.INDEXES_BY_TEXT,
    features.category_one_hot: features_sql.ONE_HOT_VECTORS,
    features.client_features: features_sql.CLIENT_VECTORS,
    features.campaign_features: features_sql.CAMPAIGN_VECTORS,
    features.feed_features: features_sql.FEED_VECTORS,
    response.baseline_confusion_matrix: response_sql.LONG_CALL_CONFUSION_MATRIX,
    response.baseline_metrics_by_job: response_sql.REPEAT_SUBSCRIBER_METRICS_BY_JOB,
    upkeep.rfm_incremental_merge: upkeep_sql.MERGED_MEASURES,
    upkeep.invoice_month_refresh: upkeep_sql.LINES_BY_MONTH,
    upkeep.contact_upsert: upkeep_sql.MERGED_CONTACTS,
    streams.stream_invoice_ingest: streams_sql.TYPED_MESSAGES,
    streams.stream_rfm_segments: streams_sql.FEED_CUSTOMER_SEGMENTS,
    streams.stream_daily_country_spend: streams_sql.DAILY_COUNTRY_SPEND,
    streams.stream_contact_outcomes: streams_sql.CALLS_WITH_DECISIONS,
}

SIZE_BASED_BROADCAST_QUERIES = [
    files.invoice_file_intake_job,
    articles.basket_rules_job,
    invoices.lines_at_last_purchase_times,
    invoices.lines_with_customer_totals,
    customers.rfm_latest,
    segments.segment_top_products,
    upkeep.rfm_incremental_merge,
    upkeep.invoice_month_refresh,
    upkeep.contact_upsert,
]


@pytest.mark.parametrize("analysis", SQL_EQUIVALENTS)
def test_result_matches_sql(spark, data_dir, analysis):
    assert_matches_sql(analysis(spark, data_dir), SQL_EQUIVALENTS[analysis], data_dir)


@pytest.mark.parametrize("analysis", SQL_EQUIVALENTS)
def test_result_matches_sql_on_empty_input(spark, empty_dir, analysis):
    assert_matches_sql(analysis(spark, empty_dir), SQL_EQUIVALENTS[analysis], empty_dir)


@pytest.mark.parametrize("analysis", SIZE_BASED_BROADCAST_QUERIES)
def test_result_matches_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcast, analysis
):
    assert_matches_sql(analysis(spark, odd_dir), SQL_EQUIVALENTS[analysis], odd_dir)
