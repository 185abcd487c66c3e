"""Registry of the reports and models that the CLI can run on an archive, keyed by name."""

from reelstage.analytics import (
    accounts,
    customers,
    dimensions,
    estimates,
    products,
    sales,
    warehouse,
)
from reelstage.analytics import sentiment as sentiment_reports
from reelstage.models import (
    recommendations,
    repeat_purchases,
    segments,
    sentiment,
    topics,
)
from reelstage.plans import log_fields, refusals, review_text, upload_repair, uploads
from reelstage.quality import feeds, keywords, logs, purchases

REPORTS = {
    report.__name__: report
    for report in (
        review_text.review_tokenize,
        review_text.review_stop_word_removal,
        review_text.review_keyword_flags,
        log_fields.log_path_text,
        uploads.review_csv_scan,
        uploads.purchase_csv_scan,
        upload_repair.review_csv_repair,
        upload_repair.torn_review_repair,
        refusals.refused_file_report,
        logs.log_element_census,
        logs.log_field_quality,
        logs.log_arrival_delay,
        logs.review_log_reconciliation,
        purchases.purchase_type_inference,
        purchases.purchase_column_profile,
        purchases.dropped_purchase_value,
        purchases.purchase_price_outliers,
        keywords.keyword_rule_accuracy,
        keywords.keyword_near_misses,
        keywords.keyword_context,
        keywords.word_sentiment_counts,
        feeds.feed_delivery_audit,
        feeds.doubled_purchase_days,
        feeds.review_edit_impact,
        feeds.unmatched_author_ids,
        warehouse.review_log_wide,
        warehouse.review_analytics_fact,
        warehouse.customer_review_metrics,
        warehouse.customer_device_history,
        dimensions.log_dimension_tables,
        sentiment_reports.sentiment_context_cube,
        sentiment_reports.sentiment_daily_trend,
        sentiment_reports.spend_by_sentiment_band,
        sentiment_reports.review_last_purchase,
        sentiment_reports.spend_around_review,
        accounts.review_bursts,
        accounts.linked_accounts,
        sales.revenue_rollup,
        sales.top_products_by_country,
        sales.return_matching,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.customer_running_spend,
        products.product_pair_lift,
        products.frequent_baskets,
        products.product_rank,
        estimates.approx_distinct_addresses,
        estimates.approx_invoice_quantiles,
        estimates.approx_frequent_words,
        sentiment.learned_review_sentiment,
        segments.customer_segments,
        recommendations.product_recommendations,
        repeat_purchases.repeat_purchase_prediction,
        topics.review_topics,
    )
}
