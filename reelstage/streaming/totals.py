"""Streaming aggregations for log counts, daily revenue and customer sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from reelstage import schemas
from reelstage.analytics.inputs import review_aggregates
from reelstage.functions.money import line_amount, money_sum
from reelstage.functions.nulls import all_not_null
from reelstage.operators.joins import lookup_join
from reelstage.operators.versions import replace_by_keys
from reelstage.plans.upserts import CURRENT_REVIEWS, merge_reviews
from reelstage.quality.logs import LATE_AFTER_DAYS, with_delay
from reelstage.sources.scratch import materialize
from reelstage.sources.versioned import Table, Version
from reelstage.streaming.runtime import start_update_stream

LOG_COUNTS = Table(
    "log_counts",
    schemas.schema(
        log_date=schemas.DATE,
        device=schemas.TEXT,
        on_time_logs=schemas.COUNT,
        late_logs=schemas.COUNT,
    ),
)
DAILY_REVENUE = Table(
    "daily_revenue",
    schemas.schema(
        invoice_day=schemas.DATE,
        country=schemas.TEXT,
        line_count=schemas.COUNT,
        net_units=schemas.COUNT,
        net_amount=schemas.MONEY,
    ),
)
CUSTOMER_SENTIMENT = Table(
    "customer_sentiment",
    schemas.schema(
        cid=schemas.TEXT,
        review_count=schemas.COUNT,
        review_score=schemas.COUNT,
        last_arrived_at=schemas.TIME,
    ),
)


def stream_log_counts(
    logs: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`LOG_COUNTS`: on-time and late log counts per date and device.

    The state holds only one row per date and device, so no watermark is needed. With one, a single
    log dated 2099 would advance the watermark past every real date.
    """
    is_late = col("delay") > LATE_AFTER_DAYS
    counts_df = (
        with_delay(logs)
        .groupBy("log_date", "device")
        .agg(
            count_if(~is_late).alias("on_time_logs"),
            count_if(is_late).alias("late_logs"),
        )
    )
    return _start_overwrite_stream(counts_df, LOG_COUNTS, output_path, interval)


def stream_revenue(
    purchases: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`DAILY_REVENUE`: sales totals per day and country, net of returns."""
    totals_df = (
        purchases.filter(all_not_null("invoice_date"))
        .groupBy(to_date("invoice_date").alias("invoice_day"), "country")
        .agg(
            count("*").alias("line_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("net_units"),
            money_sum(line_amount()).alias("net_amount"),
        )
    )
    return _start_overwrite_stream(totals_df, DAILY_REVENUE, output_path, interval)


def stream_customer_totals(
    reviews: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`CUSTOMER_SENTIMENT`: the count and score of each customer's current reviews.

    An edit retracts the previous version's contribution, even if the customer ID changes. Each
    batch is merged into the current reviews table, and only affected customers are re-aggregated.
    """
    return start_update_stream(
        reviews, output_path, _upsert_customer_sentiment, interval
    )


def _start_overwrite_stream(
    totals_df: DataFrame, table: Table, output_path: str, interval: str | None
) -> StreamingQuery:
    def overwrite_table(batch_df: DataFrame, draft: Version) -> None:
        draft.replace(table, batch_df)

    return start_update_stream(
        totals_df, output_path, overwrite_table, interval, output_mode="complete"
    )


def _upsert_customer_sentiment(reviews: DataFrame, draft: Version) -> None:
    review_versions_df = merge_reviews(reviews, draft)
    affected_customers_df = materialize(
        review_versions_df.select("cid").dropna().distinct()
    )
    totals_df = (
        lookup_join(draft.read(CURRENT_REVIEWS), affected_customers_df, ["cid"], "semi")
        .groupBy("cid")
        .agg(*review_aggregates(), F.max("arrived_at").alias("last_arrived_at"))
    )
    replace_by_keys(draft, CUSTOMER_SENTIMENT, affected_customers_df, totals_df)
