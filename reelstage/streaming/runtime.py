"""Helpers for streaming file ingestion and exactly-once micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reelstage.sources.scratch import scratch_scope
from reelstage.sources.versioned import TableFolder, Version

_LAST_BATCH_KEY = "last_batch"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream, oldest first."""
    return build_file_stream_reader(spark, schema, files_per_batch).parquet(path)


def start(
    writer: DataStreamWriter, output_path: str, interval: str | None
) -> StreamingQuery:
    """Start a checkpointed query triggered every ``interval``, or by ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_update_stream(
    stream_df: DataFrame,
    output_path: str,
    update_fn: Callable[[DataFrame, Version], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch exactly once to the tables in ``output_path``.

    The batch ID is committed with the batch's changes, so replayed batches can be skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = TableFolder(batch_df.sparkSession, output_path).current()
        if batch_id <= version.marks.get(_LAST_BATCH_KEY, -1):
            # A stateful query only commits its state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession), version.change() as draft:
            update_fn(batch_df, draft)
            draft.marks[_LAST_BATCH_KEY] = batch_id

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        output_path,
        interval,
    )


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that ingests every file, regardless of modification time."""
    # By default, Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
