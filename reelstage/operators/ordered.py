"""Running totals, as-of joins and exact quantiles over groups of any size.

A window sorts each group in one task, which doesn't scale to skewed keys (such as a shared account)
or global rankings. Large groups are instead range-partitioned into slices at sampled split points.
Each slice has its own window, and a small table of slice totals carries results across slices.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelstage import settings
from reelstage.functions.nulls import all_not_null
from reelstage.operators.columns import with_column_no_pushdown
from reelstage.operators.joins import join_on
from reelstage.sources.scratch import measure, stable_row_hash

_SLICES_PER_PARTITION = 8
_MAX_SPLIT_POINTS = 2**15 - 1


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sum_before: Mapping[str, Column] | None = None,
    max_before: Mapping[str, Column] | None = None,
    sum_overall: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over each row's group, sorted ascending by ``order_by`` with nulls first.

    Each mapping is from an output column name to the expression to aggregate. ``sum_before`` and
    ``max_before`` cover strictly preceding rows; ``sum_overall`` covers the whole group. An empty
    sum is 0 and an empty maximum is null. Ties in ``order_by`` are ordered arbitrarily.
    """
    preceding = (Window.unboundedPreceding, -1)
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    sum_before, max_before, sum_overall = (
        sum_before or {},
        max_before or {},
        sum_overall or {},
    )
    sums = {**sum_before, **sum_overall}
    values = {**sum_before, **max_before, **sum_overall}

    def aggregate(name: str, value: Column | str) -> Column:
        return F.sum(value) if name in sums else F.max(value)

    def apply_window(
        input_df: DataFrame, partition_cols: list[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        frames = {
            name: unbounded if name in sum_overall else preceding for name in values
        }
        return input_df.withColumns(
            {
                name: aggregate(name, value).over(window.rowsBetween(*frames[name]))
                for name, value in values.items()
            }
        )

    def zero_if_null(name: str) -> Column:
        return coalesce(name, lit(0))

    measured = measure(df)
    if measured.rows <= settings.get_max_task_rows(df.sparkSession):
        result = apply_window(measured.frame, list(keys), order_by)
        return result.withColumns({name: zero_if_null(name) for name in sums})

    sliced = _with_slices(measured.frame, measured.rows, keys, order_by)
    # Only groups that were split have totals, so there are at most two rows per split point.
    totals = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*(aggregate(name, value).alias(name) for name, value in values.items()))
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_exprs = {
        name: aggregate(name, name).over(slice_window.rowsBetween(*preceding))
        for name in values
    } | {
        name: F.sum(name).over(slice_window.rowsBetween(*unbounded))
        for name in sum_overall
    }
    carry_df = totals.select(
        *keys, "_slice", *(c.alias(f"_carry_{n}") for n, c in carry_exprs.items())
    )

    slice_keys = [*keys, "_slice"]
    windowed = apply_window(sliced, slice_keys, order_by)
    joined = join_on(
        windowed, broadcast(carry_df), slice_keys, "left", nulls_match=True
    )
    combined = {
        **{
            name: zero_if_null(name) + zero_if_null(f"_carry_{name}")
            for name in sum_before
        },
        **{name: coalesce(f"_carry_{name}", name, lit(0)) for name in sum_overall},
        **{name: greatest(name, f"_carry_{name}") for name in max_before},
    }
    return joined.withColumns(combined).select(*df.columns, *values)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` in ``history`` for each row's keys, at or before its time.

    If the value is a struct whose first field is the time, this selects the latest entry, with the
    other fields as tie-breakers. Null keys and times never match. To avoid joining each row to all
    earlier entries, both tables are unioned and sorted, and the value is carried forward.
    """
    entries = history.filter(all_not_null(*keys, time_col)).select(
        *keys, time_col, col(value_col).alias("_entry"), lit(False).alias("_asks")
    )
    unioned = df.withColumn("_asks", lit(True)).unionByName(
        entries, allowMissingColumns=True
    )
    filled = with_running_aggregates(
        unioned, keys, [time_col, "_asks"], max_before={value_col: col("_entry")}
    )
    return filled.filter("_asks").select(*df.columns, value_col)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    total: str | None = None,
) -> DataFrame:
    """Return each group's non-null count ``n`` and exact quantiles, at rank ``ceil(quantile * n)``.

    Equal values are aggregated into counts before sorting. ``total`` names an optional sum column.
    """
    counts = (
        df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    count = col("_count")
    ranked = with_running_aggregates(
        counts,
        keys,
        [value_col],
        sum_before={"_below": count},
        sum_overall={"n": count},
    )
    cumulative_count = col("_below") + count
    sums = [F.sum(col(value_col) * count).alias(total)] if total else []
    return ranked.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *sums,
        *(
            quantile_from_cumulative_counts(
                col(value_col), cumulative_count, col("n"), quantile
            ).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def quantile_from_cumulative_counts(
    value: Column, cumulative_count: Column, total: Column, quantile: Fraction
) -> Column:
    """Aggregate to the smallest value whose cumulative count is at least ``quantile * total``."""
    return F.min(
        when(
            cumulative_count * quantile.denominator >= total * quantile.numerator, value
        )
    )


def _with_slices(
    materialized: DataFrame,
    row_count: int,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``_slice``: the number of split points at or before each row, or null in unsplit groups.

    Split points are sampled uniformly from all rows, so large groups get many and most get none.
    The sort key includes a row hash as a tie-breaker, so a split can fall between identical rows.
    """
    num_partitions = settings.get_shuffle_partitions(materialized.sparkSession)
    target_splits = min(num_partitions * _SLICES_PER_PARTITION, _MAX_SPLIT_POINTS // 2)
    max_splits = 2 * target_splits
    # The hash is independent of the sort order and uniform over 64-bit integers, so about
    # ``target_splits`` rows fall below the threshold.
    sample_hash = xxhash64("_position.token")
    threshold = -(2**63) + (2**64 - 1) * min(target_splits, row_count) // row_count
    with_sort_key = materialized.withColumn(
        "_position", struct(*order_by, stable_row_hash().alias("token"))
    )
    split_points = (
        with_sort_key.filter(sample_hash <= threshold)
        .orderBy(sample_hash)
        .limit(max_splits)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    sliced = join_on(
        with_sort_key, broadcast(split_points), keys, "left", nulls_match=True
    )
    sliced = sliced.withColumn("_passed", when(col("_cuts").isNotNull(), 0))
    # Binary search, unrolled to stay within whole-stage codegen.
    for bit in reversed(range(max_splits.bit_length())):
        candidate = col("_passed") + 2**bit
        can_advance = get("_cuts", candidate - 1) <= col("_position")
        sliced = sliced.withColumn(
            "_passed", when(can_advance, candidate).otherwise(col("_passed"))
        )
    return with_column_no_pushdown(sliced, "_slice", col("_passed")).select(
        *materialized.columns, "_slice"
    )
