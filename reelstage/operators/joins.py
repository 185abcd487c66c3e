"""Joins that stay parallel when join keys are skewed."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
)

from reelstage import settings
from reelstage.functions.nulls import all_not_null
from reelstage.sources.scratch import measure, stable_row_hash, materialize, total_bytes

# Any key outside the 10,000 most frequent holds at most 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
# Assumed upper bound on the ratio of a table's in-memory size to its on-disk size.
_MAX_COMPRESSION_RATIO = 64


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on column names, using null-safe equality if ``nulls_match`` is set."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    costly_rows: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key; ``how`` is left, inner, semi or anti.

    The lookup table is measured and broadcast if it is small, which avoids shuffling ``df``.
    Otherwise hot keys use a broadcast join, and only the remaining, evenly distributed rows are
    shuffled. That reads ``df`` up to three times, so set ``costly_rows`` to materialize it first
    if it is expensive to recompute.
    """
    if _is_tiny(lookup_df):
        return join_on(df, lookup_df, keys, how, nulls_match=nulls_match)
    measured = measure(lookup_df, size=total_bytes(lookup_df))
    size_bytes = measured.metrics["size"]
    if costly_rows and size_bytes > settings.get_max_broadcast_bytes(df.sparkSession):
        df = materialize(df)
    return prepare_lookup_join(df, size_bytes, keys, how, nulls_match=nulls_match)(
        measured.frame
    )


def prepare_lookup_join(
    df: DataFrame,
    size_bytes: int,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable :func:`lookup_join` of ``df`` to any table of at most ``size_bytes``.

    Hot keys are detected once, up front, so calling the result in a loop triggers no Spark job.
    """
    spark = df.sparkSession

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_on(left, right, keys, how, nulls_match=nulls_match)

    if size_bytes <= settings.get_max_broadcast_bytes(spark):
        return lambda lookup_df: join(df, broadcast(lookup_df))
    hot_keys = measure(
        df.groupBy(*keys)
        .agg(count("*").alias("_count"))
        .filter(col("_count") > settings.get_max_task_rows(spark))
        .orderBy(desc("_count"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys)
    )

    def join_hot_keys(left: DataFrame, join_type: str) -> DataFrame:
        return join_on(
            left, broadcast(hot_keys.frame), keys, join_type, nulls_match=True
        )

    def skew_join(lookup_df: DataFrame) -> DataFrame:
        # Force a sort-merge join, or Spark might broadcast the table based on its compressed size.
        hinted_lookup = lookup_df.hint("merge")
        if not hot_keys.rows:
            return join(df, hinted_lookup)
        hot_joined = join(
            join_hot_keys(df, "semi"), broadcast(join_hot_keys(lookup_df, "semi"))
        )
        return hot_joined.unionByName(join(join_hot_keys(df, "anti"), hinted_lookup))

    return skew_join


def grid_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys on both sides.

    Rows of a skewed key are hashed into salt buckets on each side, and each pair of left and right
    buckets is joined independently. Other keys have one bucket and join as usual. Both inputs
    must be scans of materialized tables, with only filters and projections applied.
    """
    rows_per_bucket = max(settings.get_max_task_rows(left.sparkSession) // 100, 1)
    tagged_keys = left.select(key, lit(True).alias("_is_left")).unionByName(
        right.select(key, lit(False).alias("_is_left"))
    )
    skewed_keys = materialize(
        tagged_keys.dropna()
        .groupBy(key)
        .agg(
            ceil(count_if("_is_left") / rows_per_bucket).alias("_left_bands"),
            ceil(count_if(~col("_is_left")) / rows_per_bucket).alias("_right_bands"),
        )
        .filter(greatest("_left_bands", "_right_bands") > 1)
    )

    def add_salt(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        hashed = df.withColumn("_token", stable_row_hash()).filter(all_not_null(key))
        own_buckets, other_buckets = (
            greatest(f"{salt}s", lit(1)) for salt in (own_salt, other_salt)
        )
        return (
            lookup_join(hashed, skewed_keys, [key])
            .withColumn(own_salt, pmod("_token", own_buckets))
            .withColumn(other_salt, explode(sequence(lit(0), other_buckets - 1)))
            .drop("_token", "_left_bands", "_right_bands")
        )

    joined = add_salt(left, "_left_band", "_right_band").join(
        add_salt(right, "_right_band", "_left_band"), [key, "_left_band", "_right_band"]
    )
    return joined.filter(condition).drop("_left_band", "_right_band")


def _is_tiny(df: DataFrame) -> bool:
    """Check whether the estimated size is small enough to broadcast without a hint or measuring."""
    spark = df.sparkSession
    auto_threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    )
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= min(
        auto_threshold,
        settings.get_max_broadcast_bytes(spark) // _MAX_COMPRESSION_RATIO,
    )
