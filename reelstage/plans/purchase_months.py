"""A purchase table partitioned by month, with compaction of the small files that loads produce.

Every load or compaction writes ``<path>/<kind>-<id>/invoice_month=<first day>/`` in one Spark job
and then commits a version that lists those directories. Readers can't see them before the commit.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract,
    to_date,
    trunc,
    xxhash64,
)

from reelstage import schemas
from reelstage.functions.money import line_amount, money_sum
from reelstage.operators.joins import join_on
from reelstage.plans.purchases import PURCHASES, load_purchases
from reelstage.plans.screening import append_report
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import (
    stable_row_hash,
    scratch_path,
    materialize,
    unique_name,
)
from reelstage.sources.storage import Location
from reelstage.sources.versioned import TableFolder, create_empty_df

MONTH_COLUMN = "invoice_month"
TARGET_BYTES = 128 * 1024 * 1024
# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOADED, _MERGED = "loaded", "merged"


class MonthlyPurchases:
    """A target table for :func:`load_purchases`. Rows with a null date get their own partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = TableFolder(spark, path)

    def create(self) -> None:
        """Do nothing: a store with no versions is already an empty table."""

    def append(self, df: DataFrame) -> None:
        """Append all rows atomically, matching columns by position."""
        typed_df = df.toDF(*schemas.PURCHASE_COLUMNS).to(schemas.PURCHASES)
        with self.folder.change() as draft:
            draft.parts.setdefault(PURCHASES.name, []).extend(
                self._write(typed_df, _LOADED)
            )

    def read(self, months: Sequence[date | None] | None = None) -> DataFrame:
        """Read all rows, or prune to the partitions in ``months``, each given by its first day."""
        parts = self._parts()
        if months is not None:
            partition_values = {str(month or _NULL_PARTITION) for month in months}
            parts = [
                part
                for part in parts
                if _parse_partition_month(part) in partition_values
            ]
        return self._scan(parts)

    def census(self) -> DataFrame:
        """Return each month's row count (``lines``), ``net_amount`` and file count (``files``)."""
        df = self.read()
        file_path = col("_metadata.file_path") if self._parts() else lit(None)
        return df.groupBy(_month().alias(MONTH_COLUMN)).agg(
            count("*").alias("lines"),
            money_sum(line_amount()).alias("net_amount"),
            count_distinct(file_path).alias("files"),
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Compact each month's small files into files of about ``target_bytes``.

        A load's files for a month are small if they average under half the target. Other files
        aren't read, nor are months with no loads since their last compaction. The new files replace
        the old ones atomically once their row count is verified. Superseded files are then deleted
        if this run wrote them; files from earlier runs are left for the store's owner to clean up.
        """
        version = self.folder.current()
        active_parts = version.parts.get(PURCHASES.name, [])
        old_parts, file_counts = _plan_compaction(
            self._sizes(active_parts), target_bytes
        )
        if not old_parts:
            return
        df = self._scan(old_parts)
        repartitioned_df = df.repartitionById(
            sum(file_counts.values()), _file_number(file_counts)
        )
        with version.change() as draft:
            new_parts = self._write(
                repartitioned_df.select(*schemas.PURCHASE_COLUMNS), _MERGED
            )
            if (actual := self._scan(new_parts).count()) != (expected := df.count()):
                raise RuntimeError(
                    f"Merging {expected} rows gave {actual}; the table is unchanged."
                )
            draft.parts[PURCHASES.name] = sorted(
                {*active_parts, *new_parts} - {*old_parts}
            )
        for part in old_parts:
            Location(self.spark, self._path(part)).remove_if_own()

    def _parts(self) -> list[str]:
        return self.folder.current().parts.get(PURCHASES.name, [])

    def _path(self, part: str) -> str:
        return f"{self.folder.path}/{part}"

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_empty_df(self.spark, schemas.PURCHASES)
        return self.spark.read.schema(schemas.PURCHASES).parquet(
            *map(self._path, parts)
        )

    def _write(self, df: DataFrame, kind: str) -> list[str]:
        dir_name = unique_name(kind)
        location = Location(self.spark, self.folder.path).own(dir_name)
        df.withColumn(MONTH_COLUMN, _month()).write.partitionBy(MONTH_COLUMN).parquet(
            location.uri
        )
        return [f"{dir_name}/{partition}" for partition in location.names()]

    def _sizes(self, parts: Sequence[str]) -> list[Row]:
        """Aggregate ``files`` and ``bytes`` per ``part`` in Spark, using only file metadata."""
        if not parts:
            return []
        listing_df = self.spark.read.load(list(map(self._path, parts)), "binaryFile")
        part = regexp_extract("path", r"([^/]+/[^/]+)/[^/]+$", 1).alias("part")
        totals = count("*").alias("files"), F.sum("length").alias("bytes")
        return listing_df.groupBy(part).agg(*totals).collect()


def purchase_table_compaction(
    spark: SparkSession,
    data_dir: str,
    report_path: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Load the feed into a partitioned copy of the purchase table, compact it and compare by month."""
    table = MonthlyPurchases(spark, scratch_path(spark, "monthly"))
    table.append(read_table(spark, data_dir, "user_purchase"))
    raw_df = read_table(spark, data_dir, "purchase_raw")
    report_path = report_path or scratch_path(spark, "report")
    for batch_id in range(num_batches):
        batch_df = raw_df.filter(
            pmod(xxhash64("source_file"), lit(num_batches)) == batch_id
        )
        append_report(load_purchases(batch_df, table), report_path)

    before_df = materialize(
        table.census()
        .drop("net_amount")
        .toDF(MONTH_COLUMN, "lines_before", "files_before")
    )
    table.compact()
    return join_on(
        before_df, table.census(), [MONTH_COLUMN], "left", nulls_match=True
    ).select(
        MONTH_COLUMN,
        "lines_before",
        col("lines").alias("lines_after"),
        "net_amount",
        "files_before",
        col("files").alias("files_after"),
    )


def _month() -> Column:
    return trunc(to_date("invoice_date"), "month")


def _parse_partition_month(part: str) -> str:
    return part.rpartition("=")[2]


def _plan_compaction(
    sizes: Sequence[Row], target_bytes: int
) -> tuple[list[str], dict[str, int]]:
    """Return the parts to compact and the number of output files for each affected month."""
    small_parts_by_month = defaultdict(list)
    for size in sizes:
        if 2 * size.bytes < size.files * target_bytes:
            small_parts_by_month[_parse_partition_month(size.part)].append(size)
    parts, file_counts = [], {}
    for month, group in small_parts_by_month.items():
        num_output_files = math.ceil(sum(size.bytes for size in group) / target_bytes)
        has_new_load = any(size.part.startswith(_LOADED) for size in group)
        if has_new_load and num_output_files < sum(size.files for size in group):
            parts += [size.part for size in group]
            file_counts[month] = num_output_files
    return parts, file_counts


def _file_number(file_counts: dict[str, int]) -> Column:
    """Return each row's global output file index, hashing a month's rows evenly over its files."""
    month = coalesce(_month().cast("string"), lit(_NULL_PARTITION))

    def lookup_by_month(values: list[int]) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(values))[month]

    counts = list(file_counts.values())
    offsets = list(accumulate(counts[:-1], initial=0))
    return (
        lookup_by_month(offsets) + pmod(stable_row_hash(), lookup_by_month(counts))
    ).cast("int")
