"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

The tree is built one level at a time. Each node is split along its widest dimension at the
weighted median, found by iteratively refining distributed histograms. Only one row per node is
collected to the client, and all row-level work runs as Spark SQL expressions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    crc32,
    explode,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from reelstage import settings
from reelstage.llm.corpus import text_or_empty, read_corpus_table
from reelstage.sources.scratch import measure

_ROW_OVERHEAD_BYTES = 8
# A row's position along a dimension is its coordinate, followed by a hash that breaks ties.
_COORDINATE_BITS, _TIE_BITS = 22, 40
_BINS = 4096
# A split search converges once the median bin holds at most this fraction of a shard's bytes.
_TOLERANCE = 0.001


@dataclass
class _Cut:
    """Search state for one node's split point.

    ``wanted`` is the left child's target byte size, and ``below`` is the byte count below ``low``.
    """

    axis: int
    left_shards: int
    wanted: int
    low: int = 0
    high: int = 2 ** (_COORDINATE_BITS + _TIE_BITS) - 1
    below: int = 0
    at: int | None = None


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str] = ("lang", "source", "size"),
    *,
    shards: int | None = None,
    target_bytes: int = 2**30,
) -> DataFrame:
    """Add each document's ``size`` and its zero-based ``shard`` and ``slot`` within the shard.

    The size is the UTF-8 byte length of ``text`` plus 8. Nodes are split until they hold about
    ``target_bytes``, or ``1 / shards`` of the total if ``shards`` is given. Numeric dimensions are
    ordered by value and others by hash, with nulls first. Ties are broken by a hash of id and
    text, so a large source or group of duplicate texts can span several shards.

    Null text counts as zero bytes. Rows with the same id, text and dimensions share a shard but
    get distinct slots. Documents are never split, so shards may be empty if a text exceeds the
    shard size or there are too few rows. Other columns are preserved; existing ``size``, ``shard``
    and ``slot`` columns are replaced.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension and a positive number of shards or bytes."
        )
    size = octet_length(text_or_empty("text")).cast("long") + _ROW_OVERHEAD_BYTES
    sized_df = docs.drop("shard", "slot").withColumn("size", size)
    axes = [f"axis_{k}" for k in range(len(dimensions))]
    points_df = sized_df.select(
        struct("*").alias("document"),
        "size",
        shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _TIE_BITS).alias("tie"),
        *(
            _coordinate(sized_df, name).alias(axis)
            for name, axis in zip(dimensions, axes)
        ),
    )
    measured = measure(
        points_df.drop("document"), bytes=F.sum("size"), **_extent_aggregates(axes)
    )
    total_bytes = measured.metrics["bytes"] or 0
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)

    def assign_root_node(df: DataFrame) -> DataFrame:
        scaled_axes = {axis: _scale_coordinate(axis, measured.metrics) for axis in axes}
        return df.withColumns({**scaled_axes, "shard": lit(0)})

    # A node's id is its first shard; ``shard_counts`` holds the number of shards each node covers.
    metadata_df = assign_root_node(measured.frame)
    assigned_df = assign_root_node(points_df)
    shard_counts = {0: shards}
    while splits := _find_node_splits(
        metadata_df, axes, shard_counts, total_bytes / shards
    ):
        metadata_df = _assign_child_nodes(metadata_df, axes, splits)
        assigned_df = _assign_child_nodes(assigned_df, axes, splits)
        for node, split in splits.items():
            shard_counts[node + split.left_shards] = (
                shard_counts[node] - split.left_shards
            )
            shard_counts[node] = split.left_shards
    return _with_slots(assigned_df, metadata_df, measured.rows / shards).select(
        "document.*", "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    sharded_df.write.partitionBy("shard").parquet(path)


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum for 24 shards of equal byte size."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checksummed_df = docs.withColumn("text_crc32", crc32(text_or_empty("text")))
    return assign_shards(checksummed_df, shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _coordinate(df: DataFrame, name: str) -> Column:
    if isinstance(df.select(name).schema[0].dataType, NumericType):
        value = col(name).cast("double")
        return when(F.abs(value) < math.inf, value)
    return when(col(name).isNotNull(), xxhash64(name).cast("double"))


def _extent_aggregates(axes: Sequence[str]) -> dict[str, Column]:
    return {
        f"{agg_fn.__name__}_{axis}": agg_fn(axis)
        for axis in axes
        for agg_fn in (F.min, F.max)
    }


def _scale_coordinate(axis: str, extents: dict) -> Column:
    """Min-max scale a coordinate to a common range so widths are comparable across dimensions."""
    low = extents[f"min_{axis}"] or 0.0
    high = extents[f"max_{axis}"] or 0.0
    normalized = (col(axis) / 2 - low / 2) / ((high / 2 - low / 2) or 1.0)
    return coalesce(floor(normalized * (2**_COORDINATE_BITS - 2)) + 1, lit(0))


def _find_node_splits(
    metadata_df: DataFrame,
    axes: Sequence[str],
    shard_counts: dict[int, int],
    shard_bytes: float,
) -> dict[int, _Cut]:
    """Find the split point of every non-empty node that covers more than one shard."""
    if max(shard_counts.values()) == 1:
        return {}
    extents = (column.alias(name) for name, column in _extent_aggregates(axes).items())
    splits = {}
    for node in (
        metadata_df.groupBy("shard")
        .agg(F.sum("size").alias("bytes"), *extents)
        .collect()
    ):
        if (shards := shard_counts[node.shard]) > 1:
            widths = [node[f"max_{axis}"] - node[f"min_{axis}"] for axis in axes]
            left_shards = shards // 2
            splits[node.shard] = _Cut(
                widths.index(max(widths)),
                left_shards,
                node.bytes * left_shards // shards,
            )

    while pending := {
        node: split for node, split in splits.items() if split.at is None
    }:
        for median_bin in _find_median_bins(metadata_df, axes, pending):
            split = splits[median_bin.shard]
            split.low, split.high, split.below = (
                median_bin.low,
                median_bin.high,
                median_bin.below,
            )
            if split.low == split.high or median_bin.bytes <= _TOLERANCE * shard_bytes:
                goes_left = 2 * (split.wanted - split.below) >= median_bin.bytes
                split.at = split.high if goes_left else split.low - 1
    return splits


def _find_median_bins(
    metadata_df: DataFrame, axes: Sequence[str], splits: dict[int, _Cut]
) -> list[Row]:
    """Return the histogram bin containing the weighted median within each node's search range."""
    low = col("cut.low")
    high = col("cut.high")
    position = col("position")
    bin_width = call_function("div", high - low, lit(_BINS)) + 1
    histogram_df = (
        _with_splits(metadata_df, axes, splits)
        .filter(position.between(low, high))
        .groupBy("shard", call_function("div", position - low, bin_width).alias("bin"))
        .agg(
            F.sum("size").alias("bytes"),
            F.min(position).alias("low"),
            F.max(position).alias("high"),
            F.max("cut.below").alias("below"),
            F.max("cut.wanted").alias("wanted"),
        )
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("shard").orderBy("bin"))
    cumulative_df = histogram_df.withColumn(
        "below", col("below") + cumulative_bytes - col("bytes")
    )
    remaining_bytes = col("wanted") - col("below")
    return cumulative_df.filter(remaining_bytes.between(0, col("bytes") - 1)).collect()


def _with_splits(
    df: DataFrame, axes: Sequence[str], splits: dict[int, _Cut]
) -> DataFrame:
    """Add each row's node split, if any, as ``cut`` and its ``position`` along the split axis."""
    split_records = [
        vars(splits[node]) if node in splits else None
        for node in range(max(splits) + 1)
    ]
    fields = (
        "axis:int,left_shards:int,wanted:long,low:long,high:long,below:long,at:long"
    )
    split_lookup = from_json(lit(json.dumps(split_records)), f"array<struct<{fields}>>")
    coordinate = get(array(*axes), col("cut.axis"))
    position = shiftleft(coordinate, _TIE_BITS) + col("tie")
    return df.withColumn("cut", get(split_lookup, col("shard"))).withColumn(
        "position", position
    )


def _assign_child_nodes(
    df: DataFrame, axes: Sequence[str], splits: dict[int, _Cut]
) -> DataFrame:
    shard_offset = when(
        col("position") > col("cut.at"), col("cut.left_shards")
    ).otherwise(0)
    # explode() prevents the optimizer from inlining each level's expression into the next.
    child = explode(array(col("shard") + shard_offset))
    return (
        _with_splits(df, axes, splits)
        .withColumn("shard", child)
        .drop("cut", "position")
    )


def _with_slots(
    assigned_df: DataFrame, metadata_df: DataFrame, rows_per_shard: float
) -> DataFrame:
    """Number each shard's rows in hash order, using hash-range buckets to parallelize the work."""
    spark = assigned_df.sparkSession
    num_buckets = max(
        settings.get_shuffle_partitions(spark),
        rows_per_shard // settings.get_max_task_rows(spark),
    )
    bucket = floor(col("tie") / 2**_TIE_BITS * num_buckets).alias("part")
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    offsets_df = (
        metadata_df.groupBy("shard", bucket)
        .count()
        .select("shard", "part", (cumulative_count - col("count")).alias("first"))
    )
    row_number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie"))
    bucketed_df = assigned_df.withColumn("part", bucket).join(
        offsets_df.hint("merge"), ["shard", "part"]
    )
    return bucketed_df.withColumn("slot", col("first") + row_number - 1)
