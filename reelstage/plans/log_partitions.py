"""A date-partitioned table of staged logs, refreshed with new and late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from reelstage import schemas
from reelstage.functions.values import time_literal
from reelstage.operators.joins import lookup_join
from reelstage.plans.logs import parse_logs
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import (
    measure,
    stable_row_hash,
    scratch_path,
    materialize,
)
from reelstage.sources.storage import Location
from reelstage.sources.versioned import Table, TableFolder, create_empty_df

_DELIVERY_COLUMNS = schemas.DELIVERY_METADATA.names
_ROW_SCHEMA = schemas.schema(schemas.STAGED_LOGS, schemas.DELIVERY_METADATA)
_STAGED_DELIVERIES = Table("deliveries", schemas.DELIVERY_METADATA)
_UNFINISHED = "unfinished"
_ROWS_PER_FILE = 5_000_000


class DatePartitionedLogs:
    """Typed logs in ``<path>/log_date=<date>/``; rows without a valid date share one partition.

    Refreshes are append-only, so other partitions are untouched and existing rows cannot be lost.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._ledger = TableFolder(spark, f"{self.path}/_ledger")

    def read(self) -> DataFrame:
        """Read all staged rows. Filtering on ``log_date`` enables partition pruning."""
        if not Location(self.spark, self.path).names():
            return create_empty_df(self.spark, _ROW_SCHEMA)
        return (
            self.spark.read.schema(_ROW_SCHEMA)
            .parquet(self.path)
            .select(*_ROW_SCHEMA.names)
        )

    def refresh(self, logs: DataFrame) -> None:
        """Append deliveries not yet staged, identified by ``source_file`` and ``arrived_at``."""
        ledger = self._ledger.current()
        staged = ledger.read(_STAGED_DELIVERIES)
        pending = lookup_join(logs, staged, _DELIVERY_COLUMNS, "anti")
        parsed = measure(parse_logs(pending).select(*_ROW_SCHEMA.names))
        if not parsed.rows:
            return
        new_rows = parsed.frame
        new_deliveries = parsed.frame.select(*_DELIVERY_COLUMNS).distinct()
        unfinished = ledger.marks.get(_UNFINISHED, False)
        if unfinished:
            # An interrupted refresh may already have written any subset of these rows.
            written = lookup_join(
                self.read(), new_deliveries, _DELIVERY_COLUMNS, "semi"
            ).select(*_ROW_SCHEMA.names)
            new_rows = materialize(new_rows.exceptAll(written))
            # Keep the flag set until all other interrupted deliveries have been retried.
            existing = self.read().select(*_DELIVERY_COLUMNS).distinct()
            unfinished = not existing.join(
                staged.union(new_deliveries), _DELIVERY_COLUMNS, "anti"
            ).isEmpty()

        with ledger.change() as start_version:
            start_version.marks[_UNFINISHED] = True
        self._add_files(new_rows, parsed.rows, attempt=start_version.number)
        with start_version.change() as draft:
            draft.append(_STAGED_DELIVERIES, new_deliveries)
            draft.marks[_UNFINISHED] = unfinished

    def _add_files(self, df: DataFrame, num_rows: int, attempt: int) -> None:
        # Range partitioning writes few files per date but still splits dates too large for a task.
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_FILE
        )
        salted = df.withColumn("_token", stable_row_hash())
        writer = (
            salted.repartitionByRange(num_partitions, "log_date", "_token")
            .drop("_token")
            .write
        )
        # Reusing an attempt id would make Spark also commit leftover files from a killed refresh.
        writer.option("mapreduce.job.application.attempt.id", attempt)
        writer.parquet(self.path, "append", "log_date")


def log_partition_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2021, 10, 1)
) -> DataFrame:
    """Stage logs that arrived before ``cutoff``, append the rest, and compare counts per date."""
    logs = read_table(spark, data_dir, "log_reviews")
    table = DatePartitionedLogs(spark, scratch_path(spark, "dated-logs"))
    table.refresh(logs.filter(col("arrived_at") < time_literal(cutoff)))
    counts_before = materialize(
        table.read().groupBy("log_date").agg(count("*").alias("rows_before"))
    )
    table.refresh(logs)
    counts_after = table.read().groupBy("log_date").agg(count("*").alias("rows_after"))
    count_exprs = (
        coalesce(F.max(name), lit(0)).alias(name)
        for name in ("rows_before", "rows_after")
    )
    return (
        counts_before.unionByName(counts_after, allowMissingColumns=True)
        .groupBy("log_date")
        .agg(*count_exprs)
        .withColumn("changed", col("rows_after") > col("rows_before"))
    )
