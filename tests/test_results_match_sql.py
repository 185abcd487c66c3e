"""Compare every SQL-expressible result with DuckDB, both on the archive and on edge-case data
in a session configured to force the large-scale code paths."""

import re

import pytest

from reelstage.analytics import (
    accounts,
    customers,
    dimensions,
    products,
    sales,
    sentiment,
    warehouse,
)
from reelstage.analytics import reports_sql as analytics_sql
from reelstage.plans import (
    erasure,
    erasure_sql,
    log_fields,
    log_partitions,
    log_schemas,
    logs,
    logs_sql,
    purchase_ledger,
    purchase_quarantine,
    purchase_runs,
    purchase_steps,
    purchases,
    purchases_sql,
    review_text,
    reviews_sql,
    uploads,
    uploads_sql,
    upserts,
)
from reelstage.quality import feeds, keywords
from reelstage.quality import logs as log_quality
from reelstage.quality import purchases as purchase_quality
from reelstage.quality import reports_sql as quality_sql
from tests.support import Prefetched, assert_matches_sql, physical_plan


def dimension_members(spark, data_dir):
    return dimensions.log_dimension_tables(spark, data_dir).drop("member_id")


REFERENCE_SQL = {
    erasure.customer_erasure: erasure_sql.ROWS_AROUND_ERASURE_SQL,
    log_schemas.log_schema_evolution: logs_sql.EVOLVED_LOGS_SQL,
    purchase_runs.purchase_load_rollback: purchases_sql.TABLE_AFTER_ROLLBACK_SQL,
    review_text.review_sentiment: reviews_sql.REVIEW_LABELS_SQL,
    review_text.review_tokenize: reviews_sql.TOKEN_COUNTS_SQL,
    review_text.review_stop_word_removal: reviews_sql.STOP_WORD_COUNTS_SQL,
    review_text.review_keyword_flags: reviews_sql.KEYWORD_HITS_SQL,
    review_text.review_tokens: reviews_sql.TOKENS_SQL,
    review_text.review_content_words: reviews_sql.CONTENT_WORDS_SQL,
    review_text.review_keyword_flag: reviews_sql.KEYWORD_FLAG_SQL,
    review_text.review_flag_as_int: reviews_sql.FLAG_AS_INT_SQL,
    log_fields.review_logs: logs_sql.TYPED_LOGS_SQL,
    log_fields.log_path_text: logs_sql.FURTHER_FIELDS_SQL,
    log_fields.log_field_texts: logs_sql.FIELD_TEXTS_SQL,
    log_fields.log_sessions: logs_sql.SESSIONS_SQL,
    log_fields.log_locations: logs_sql.LOCATIONS_SQL,
    log_fields.log_dates: logs_sql.LOG_DATES_SQL,
    logs.log_staging_tolerant: logs_sql.FLAGGED_LOGS_SQL,
    log_partitions.log_partition_refresh: logs_sql.REFRESHED_DATES_SQL,
    purchase_steps.purchases_with_customer: purchases_sql.WITH_CUSTOMER_SQL,
    purchase_steps.purchase_customer_keys: purchases_sql.CUSTOMER_KEYS_SQL,
    purchase_steps.typed_purchases: purchases_sql.TYPED_PURCHASES_SQL,
    purchase_steps.purchase_load_file: purchases_sql.LOAD_FILE_SQL,
    purchase_steps.purchase_table_load: purchases_sql.LOADED_FILES_SQL,
    purchase_steps.purchase_staging: purchases_sql.EXPORT_AFTER_LOAD_SQL,
    purchase_steps.recreated_purchase_table: purchases_sql.PURCHASES_SQL,
    purchase_steps.appended_purchase_table: purchases_sql.APPENDED_PURCHASES_SQL,
    purchase_steps.scanned_purchase_table: purchases_sql.EXPORT_SQL,
    purchase_steps.purchase_export_columns: purchases_sql.EXPORT_SQL,
    purchase_steps.purchase_export: purchases_sql.EXPORT_SQL,
    purchase_steps.purchases_as_load_file: purchases_sql.PURCHASES_AS_CSV_SQL,
    purchase_steps.purchases_as_avro: purchases_sql.PURCHASES_SQL,
    purchases.purchase_database_export: purchases_sql.EXPORT_SQL,
    purchase_quarantine.purchase_load_quarantine: purchases_sql.ROW_OUTCOMES_SQL,
    purchase_ledger.purchase_incremental_load: purchases_sql.LEDGER_SQL,
    upserts.purchase_upsert: purchases_sql.MERGED_PURCHASES_SQL,
    upserts.purchase_table_dedup: purchases_sql.DISTINCT_PURCHASES_SQL,
    upserts.review_sentiment_upsert: reviews_sql.CURRENT_LABELS_SQL,
    uploads.review_csv_scan: uploads_sql.REVIEW_RECORDS_SQL,
    uploads.purchase_csv_scan: uploads_sql.PURCHASE_RECORDS_SQL,
    log_quality.log_element_census: quality_sql.ELEMENT_COUNTS_SQL,
    log_quality.log_field_quality: quality_sql.FIELD_ERRORS_SQL,
    log_quality.log_arrival_delay: quality_sql.ARRIVAL_DELAYS_SQL,
    log_quality.review_log_reconciliation: quality_sql.UNRECONCILED_IDS_SQL,
    purchase_quality.purchase_type_inference: quality_sql.INFERRED_TYPES_SQL,
    purchase_quality.purchase_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    purchase_quality.dropped_purchase_value: quality_sql.DROPPED_VALUE_SQL,
    purchase_quality.purchase_price_outliers: quality_sql.PRICE_OUTLIERS_SQL,
    keywords.keyword_rule_accuracy: quality_sql.RULE_ACCURACY_SQL,
    keywords.keyword_near_misses: quality_sql.NEAR_MISSES_SQL,
    keywords.keyword_context: quality_sql.PREVIOUS_TOKENS_SQL,
    keywords.word_sentiment_counts: quality_sql.WORD_COUNTS_SQL,
    feeds.feed_delivery_audit: quality_sql.DELIVERY_AUDIT_SQL,
    feeds.doubled_purchase_days: quality_sql.DUPLICATED_DAYS_SQL,
    feeds.review_edit_impact: quality_sql.EDITED_REVIEWS_SQL,
    feeds.unmatched_author_ids: quality_sql.UNMATCHED_AUTHORS_SQL,
    warehouse.review_log_wide: analytics_sql.REVIEWS_WITH_LOGS_SQL,
    warehouse.review_analytics_fact: analytics_sql.FACT_SQL,
    warehouse.customer_review_metrics: analytics_sql.CUSTOMER_METRICS_SQL,
    warehouse.customer_device_history: analytics_sql.DEVICE_HISTORY_SQL,
    dimension_members: analytics_sql.DIMENSION_MEMBERS_SQL,
    sentiment.sentiment_context_cube: analytics_sql.SENTIMENT_CUBE_SQL,
    sentiment.sentiment_daily_trend: analytics_sql.DAILY_TREND_SQL,
    sentiment.spend_by_sentiment_band: analytics_sql.SPEND_BANDS_SQL,
    sentiment.review_last_purchase: analytics_sql.LAST_PURCHASES_SQL,
    sentiment.spend_around_review: analytics_sql.SPEND_AROUND_SQL,
    accounts.review_bursts: analytics_sql.BURSTS_SQL,
    accounts.linked_accounts: analytics_sql.ACCOUNT_GROUPS_SQL,
    sales.revenue_rollup: analytics_sql.REVENUE_SQL,
    sales.top_products_by_country: analytics_sql.TOP_PRODUCTS_SQL,
    sales.return_matching: analytics_sql.MATCHED_RETURNS_SQL,
    customers.customer_rfm_scores: analytics_sql.RFM_SCORES_SQL,
    customers.cohort_retention: analytics_sql.RETENTION_SQL,
    customers.customer_running_spend: analytics_sql.RUNNING_SPEND_SQL,
    products.product_pair_lift: analytics_sql.PAIR_LIFT_SQL,
    products.frequent_baskets: analytics_sql.FREQUENT_SETS_SQL,
}


@pytest.fixture(scope="module")
def inputs(spark, strained, archive, awkward):
    return {"archive": (spark, archive), "awkward": (strained, awkward)}


@pytest.fixture(scope="module")
def results(request, inputs):
    def run_query(query, data):
        result = query(*inputs[data])
        assert not re.search(
            "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result)
        )
        return result.toArrow()

    with Prefetched(request, run_query) as prefetched:
        yield prefetched


@pytest.mark.parametrize("data", ["archive", "awkward"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(results, inputs, query, data):
    assert_matches_sql(
        results.get(query=query, data=data), REFERENCE_SQL[query], inputs[data][1]
    )
