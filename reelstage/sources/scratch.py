"""Materialize intermediate results in the cluster's shared storage.

Results that are reused or built iteratively are written as Parquet under ``spark.checkpoint.dir``.
This truncates lineage, survives executor loss and provides accurate size statistics. Each
application gets its own scratch directory, which is deleted on exit.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from reelstage import settings
from reelstage.sources.storage import Location

_lock = threading.Lock()
_application_folders: dict[tuple[str, str | None], str] = {}
_scoped_paths: ContextVar[list[str] | None] = ContextVar("scoped_paths", default=None)


def unique_name(prefix: str) -> str:
    """Generate a table or directory name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new path that all executors can access and that is deleted on application exit."""
    path = f"{_get_application_folder(spark)}/{unique_name(name)}"
    scoped_paths = _scoped_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created in the block when it exits. Required for long-running jobs."""
    created_paths: list[str] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            location = Location(spark, path)
            location.file_system.delete(location.path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame with the row count and metrics observed during the write."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]


def measure(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``df``, computing its row count and aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        df.observe(observation, count("*").alias("_rows"), *metric_cols)
    )
    values = observation.get
    return MaterializedTable(materialized_df, values.pop("_rows"), values)


def total_bytes(df: DataFrame) -> Column:
    """Build an aggregate estimating the uncompressed size of ``df``, which file sizes can understate."""
    row = struct(*(df[name] for name in df.columns))
    return coalesce(F.sum(_estimate_value_bytes(row, df.schema)), lit(0))


def stable_row_hash() -> Column:
    """Return a uniformly distributed hash for each row of a materialized table.

    It distinguishes duplicate rows and, unlike a random number, is deterministic across task
    retries, so it is safe to use as a shuffle key.
    """
    return xxhash64("_metadata.file_name", "_metadata.row_index")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            lit(8).cast("long"),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(total, lit(8))
    if isinstance(data_type, StringType):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(16)


def _get_application_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    key = (context.applicationId, checkpoint_dir)
    with _lock:
        if key not in _application_folders:
            if checkpoint_dir:
                app_dir = Location(spark, checkpoint_dir) / unique_name("reelstage")
                app_dir.file_system.mkdirs(app_dir.path)
            elif settings.is_single_machine(spark):
                app_dir = Location(
                    spark, "file:" + tempfile.mkdtemp(prefix="reelstage-")
                )
            else:
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            app_dir.file_system.deleteOnExit(app_dir.path)
            _application_folders[key] = app_dir.uri
        return _application_folders[key]
