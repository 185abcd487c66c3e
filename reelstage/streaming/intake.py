"""Ingest CSV files into a feed for the streaming jobs.

A streaming query can't pre-scan a file, so it could only read a multiline file as a single row.
Ingestion therefore streams only the paths of new files. Each micro-batch goes through the same scan
as the batch jobs and is appended to a Parquet feed, which any number of streams can consume.
"""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_add, unix_micros
from pyspark.sql.streaming import StreamingQuery

from reelstage import schemas
from reelstage.functions.values import time_literal
from reelstage.sources.csv_layout import NO_RECORDS, Layout
from reelstage.sources.csv_scan import CsvScan
from reelstage.sources.deliveries import extract_delivery_name
from reelstage.sources.files import STANDARD, Dialect
from reelstage.sources.scratch import scratch_scope, unique_name
from reelstage.sources.storage import Location
from reelstage.streaming.runtime import build_file_stream_reader, start

FILES_PER_BATCH = 10_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


class CsvIngestor:
    """Ingests each CSV file that arrives in ``input_path`` into ``feed_path`` exactly once.

    Malformed records, plus one row per unreadable file, are also written as Parquet to
    ``report_path`` with their ``record_fault``. The feed's owner may delete a batch directory once
    every stream has consumed it.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        layout: Layout,
        feed_path: str,
        report_path: str,
        *,
        dialect: Dialect = STANDARD,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self.spark = spark
        self.layout = layout
        self.dialect = dialect
        self._feed = Location(spark, feed_path)
        self._report = Location(spark, report_path)
        self._landed = build_file_stream_reader(
            spark, _BINARY_FILE_SCHEMA, files_per_batch
        ).load(input_path, "binaryFile")
        self._schema = schemas.schema(
            schemas.string_schema(layout.columns),
            schemas.DELIVERY_METADATA,
            record_fault=schemas.TEXT,
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for files every ``interval`` or, if it is None, ingest all available files and stop."""
        writer = self._landed.select("path").writeStream.foreachBatch(self._take_in)
        return start(writer, self._feed.uri, interval)

    def feed(self) -> DataFrame:
        """Return a stream of valid records. ``arrived_at`` is the file modification time in UTC."""
        df = build_file_stream_reader(self.spark, self._schema).parquet(
            f"{self._feed.uri}/batch-*"
        )
        return df.filter(col("record_fault").isNull()).drop("record_fault")

    def _take_in(self, files_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch. Each output is atomic, so a replay writes only the missing ones."""
        records_dir = self._feed / f"batch-{batch_id:010d}"
        faults_dir = self._report / f"batch={batch_id}"
        if not records_dir.exists():
            paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path)
                for file in files_df.collect()
            ]
            if not paths:
                return
            with scratch_scope(self.spark):
                _publish(self._read(paths), self._feed, records_dir)
        if not faults_dir.exists():
            records_df = self.spark.read.schema(self._schema).parquet(records_dir.uri)
            _publish(
                records_df.filter(col("record_fault") != NO_RECORDS),
                self._report,
                faults_dir,
            )

    def _read(self, paths: list[str]) -> DataFrame:
        modified_micros = unix_micros("_metadata.file_modification_time")
        df = CsvScan(self.spark, paths, self.dialect).read(
            self.layout,
            source_file=extract_delivery_name(col("_metadata.file_path")),
            arrived_at=timestamp_add(
                "MICROSECOND", modified_micros, time_literal(date(1970, 1, 1))
            ),
        )
        return df.select("record.*", "tags.*", col("fault").alias("record_fault"))


def _publish(df: DataFrame, parent_dir: Location, target: Location) -> None:
    staging_dir = parent_dir.own(unique_name("_draft"))
    try:
        df.write.parquet(staging_dir.uri)
        staging_dir.move_to(target)
    finally:
        staging_dir.remove_if_own()
