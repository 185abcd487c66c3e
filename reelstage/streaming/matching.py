"""Join streaming reviews to their logs and emit the reviews that remain unmatched.

Spark's stream-stream join sends all rows for a join key to one task, and withholds the last unmatched
reviews until later rows advance the watermark. Pending rows are therefore stored in a state table,
which a skew-resistant batch join reads and :func:`flush_unmatched_reviews` can flush.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from reelstage import schemas
from reelstage.functions.nulls import all_not_null
from reelstage.functions.values import time_literal
from reelstage.operators.joins import grid_join, lookup_join
from reelstage.parallel import run_in_parallel
from reelstage.plans.logs import parse_logs
from reelstage.plans.reviews import label_reviews
from reelstage.sources.scratch import measure, materialize
from reelstage.sources.versioned import Table, TableFolder, Version
from reelstage.streaming.runtime import start_update_stream

# Maximum gap, in either direction, between the arrival times of a review and a matching log.
MATCH_WINDOW = timedelta(hours=168)

_REVIEW_SCHEMA = schemas.schema(
    id_review=schemas.TEXT,
    cid=schemas.TEXT,
    positive_review=schemas.INT,
    review_arrived_at=schemas.TIME,
)
_LOG_SCHEMA = schemas.schema(
    log_arrived_at=schemas.TIME, log_date=schemas.DATE, device=schemas.TEXT
)
MATCHES = Table("matches", schemas.schema(_REVIEW_SCHEMA, _LOG_SCHEMA))
# Join state: reviews and logs that can still match. Each row populates only one side's columns,
# and ``pairs_found`` is set on reviews that have already matched a log.
_PENDING = Table("waiting", schemas.schema(MATCHES.schema, pairs_found=schemas.COUNT))

_REVIEW_TIME = "review_arrived_at"
_LOG_TIME = "log_arrived_at"


def stream_matches(
    reviews: DataFrame, logs: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each matching review-log pair to :data:`MATCHES` as soon as both have arrived.

    Each feed must arrive in ``arrived_at`` order, though one may lag behind the other. A review
    with no log is emitted as unmatched once the log feed has advanced past the end of its window.
    """
    labelled_reviews = label_reviews(reviews, keep=["arrived_at"]).withColumnRenamed(
        "arrived_at", _REVIEW_TIME
    )
    parsed_logs = (
        parse_logs(logs)
        .withColumnRenamed("arrived_at", _LOG_TIME)
        .filter(all_not_null("id_review"))
    )
    combined_df = labelled_reviews.unionByName(
        parsed_logs.select("id_review", *_LOG_SCHEMA.names), allowMissingColumns=True
    )
    return start_update_stream(combined_df, output_path, _match_batch, interval)


def flush_unmatched_reviews(spark: SparkSession, output_path: str) -> None:
    """Emit pending unmatched reviews and clear the state. Call once both feeds have ended for good."""
    with TableFolder(spark, output_path).change() as draft:
        draft.append(MATCHES, _filter_unmatched(draft.read(_PENDING)))
        draft.drop(_PENDING)


def _match_batch(batch: DataFrame, draft: Version) -> None:
    pending_df = draft.read(_PENDING).withColumn("is_new", lit(False))
    candidates = measure(
        pending_df.unionByName(
            batch.withColumn("is_new", lit(True)), allowMissingColumns=True
        ),
        reviews_reach=F.max(_REVIEW_TIME),
        logs_reach=F.max(_LOG_TIME),
    )
    new_df = candidates.frame.filter("is_new")
    old_df = candidates.frame.filter("NOT is_new")
    # Skip pairs where both rows were already pending; an earlier batch joined them.
    pairs_df = materialize(
        _join_reviews_to_logs(new_df, candidates.frame).unionByName(
            _join_reviews_to_logs(old_df, new_df)
        )
    )
    join_keys = ["id_review", _REVIEW_TIME]
    pair_counts_df = pairs_df.groupBy(*join_keys).agg(count("*").alias("new_pairs"))
    state_df = lookup_join(candidates.frame, pair_counts_df, join_keys).withColumn(
        "pairs_found", coalesce("pairs_found", "new_pairs")
    )

    def is_window_closed(time_col: str, feed: str) -> Column:
        """Check whether the feed's watermark has passed the row's window; null for a null time."""
        watermark = candidates.metrics[f"{feed}_reach"]
        return (
            col(time_col) + MATCH_WINDOW < time_literal(watermark)
            if watermark
            else lit(False)
        )

    is_expired = coalesce(
        is_window_closed(_REVIEW_TIME, "logs") | is_window_closed(_LOG_TIME, "reviews"),
        lit(False),
    )
    run_in_parallel(
        batch.sparkSession,
        lambda: draft.append(
            MATCHES,
            pairs_df.unionByName(_filter_unmatched(state_df.filter(is_expired))),
        ),
        lambda: draft.replace(_PENDING, state_df.filter(~is_expired)),
    )


def _join_reviews_to_logs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    reviews = left_df.filter(all_not_null(_REVIEW_TIME)).select(*_REVIEW_SCHEMA.names)
    logs = right_df.filter(all_not_null(_LOG_TIME)).select(
        "id_review", *_LOG_SCHEMA.names
    )
    review_time = col(_REVIEW_TIME)
    within_window = col(_LOG_TIME).between(
        review_time - MATCH_WINDOW, review_time + MATCH_WINDOW
    )
    return grid_join(reviews, logs, "id_review", within_window).select(
        *MATCHES.schema.names
    )


def _filter_unmatched(df: DataFrame) -> DataFrame:
    is_unmatched_review = all_not_null(_REVIEW_TIME) & col("pairs_found").isNull()
    return df.filter(is_unmatched_review).select(*MATCHES.schema.names)
