"""Streaming versions of the review, log and purchase staging jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelstage import schemas
from reelstage.functions.values import time_literal
from reelstage.operators.joins import lookup_join
from reelstage.parallel import run_in_parallel
from reelstage.plans.logs import parse_for_quarantine
from reelstage.plans.purchase_quarantine import PURCHASE_QUARANTINE, validate_rows
from reelstage.plans.purchases import PURCHASES
from reelstage.plans.reviews import label_reviews
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.files import AVRO_FORMAT, read_avro
from reelstage.sources.versioned import Version
from reelstage.streaming.runtime import start, start_update_stream

_LABELS_SCHEMA = schemas.schema(schemas.REVIEW_LABELS, source_file=schemas.TEXT)
_LOGS_SCHEMA = schemas.schema(
    schemas.STAGED_LOGS,
    source_file=schemas.TEXT,
    log=schemas.TEXT,
    malformed=schemas.FLAG,
)


def stream_review_labels(
    reviews: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming review's label and source file name to an Avro sink."""
    labels_df = label_reviews(reviews, keep=["source_file"])
    return start(
        labels_df.writeStream.format(AVRO_FORMAT).option("path", output_path),
        output_path,
        interval,
    )


def read_review_labels(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the review labels from all committed batches."""
    return read_avro(spark, output_path, _LABELS_SCHEMA)


def stream_logs(
    logs: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming logs and append them to an Avro sink partitioned by ``malformed``.

    Valid and malformed logs share a sink, so each is parsed once and written to one partition only.
    """
    parsed_df = parse_for_quarantine(logs).select(*_LOGS_SCHEMA.names)
    writer = parsed_df.writeStream.format(AVRO_FORMAT).partitionBy("malformed")
    return start(writer.option("path", output_path), output_path, interval)


def read_staged_logs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the successfully parsed logs from all committed batches."""
    logs_df = read_avro(spark, output_path, _LOGS_SCHEMA)
    return logs_df.filter(~col("malformed")).select(*schemas.STAGED_LOGS.names)


def read_quarantined_logs(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the null and malformed logs from all committed batches, in their raw form."""
    return (
        read_avro(spark, output_path, _LOGS_SCHEMA)
        .filter("malformed")
        .select("id_review", "source_file", "log")
    )


def stream_purchases(
    raw: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append purchase lines that are not already in the table, and quarantine invalid rows.

    Duplicates can arrive arbitrarily far apart, so batches are deduplicated against the target
    table. Using Spark's state store would mean retaining a second copy of every line indefinitely.
    """
    return start_update_stream(raw, output_path, _load_new_lines, interval)


def _load_new_lines(raw: DataFrame, draft: Version) -> None:
    validation = validate_rows(
        raw, earliest=F.min("invoice_date"), latest=F.max("invoice_date")
    )
    lines_df = validation.loaded.select(*PURCHASE_COLUMNS, lit(False).alias("known"))
    if draft.has(PURCHASES):
        existing_df = _find_duplicate_candidates(
            draft.read(PURCHASES), lines_df, validation.metrics
        )
        lines_df = lines_df.unionByName(existing_df.withColumn("known", lit(True)))
    new_df = (
        lines_df.groupBy(*PURCHASE_COLUMNS)
        .agg(bool_or("known").alias("known"))
        .filter("NOT known")
    )
    run_in_parallel(
        raw.sparkSession,
        lambda: draft.append(PURCHASES, new_df),
        lambda: draft.append(PURCHASE_QUARANTINE, validation.rejected),
    )


def _find_duplicate_candidates(
    target_df: DataFrame, lines_df: DataFrame, time_range: dict
) -> DataFrame:
    """Return target rows that may duplicate ``lines_df``, to avoid shuffling the whole table.

    Duplicates share a timestamp and row hash. The timestamp filter lets the scan skip older files.
    """
    invoice_date = col("invoice_date")
    row_hash = xxhash64(*PURCHASE_COLUMNS).alias("hash")
    time_filter = invoice_date.isNull()
    if time_range["earliest"]:
        time_filter |= invoice_date.between(
            time_literal(time_range["earliest"]), time_literal(time_range["latest"])
        )
    hashed_df = target_df.filter(time_filter).select("*", row_hash)
    return lookup_join(
        hashed_df, lines_df.select(row_hash).distinct(), ["hash"], "semi"
    ).drop("hash")
