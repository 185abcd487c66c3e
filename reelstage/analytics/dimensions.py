"""Dimension tables for the date, device, location and operating system of the logs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, raise_error, when, xxhash64

from reelstage import schemas
from reelstage.functions.nulls import all_not_null
from reelstage.parallel import run_in_parallel
from reelstage.plans.logs import parse_logs
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path, materialize
from reelstage.sources.versioned import Table, TableFolder, Version

_DIMENSION_SCHEMA = schemas.schema(
    member=schemas.TEXT,
    member_id=schemas.COUNT,
    log_rows=schemas.COUNT,
    first_arrived_at=schemas.TIME,
)
DIMENSIONS = {
    name: Table(f"dim_{name}", _DIMENSION_SCHEMA)
    for name in ("log_date", "device", "location", "os")
}


def load_dimensions(logs: DataFrame, store: TableFolder) -> None:
    """Upsert members into the four dimension tables from a log batch that has not been loaded yet.

    A member's surrogate key is a 64-bit hash of its text. It is independent of other members and
    of load order, and a fact table can compute it without a join. A hash collision within a
    dimension fails the load and leaves the tables unchanged.
    """
    parsed_logs = parse_logs(logs).withColumn(
        "log_date", col("log_date").cast("string")
    )
    incoming = parsed_logs.unpivot(
        ["arrived_at"], list(DIMENSIONS), "dimension", "member"
    ).select(
        "dimension",
        "member",
        lit(1).alias("log_rows"),
        col("arrived_at").alias("first_arrived_at"),
    )
    with store.change() as transaction:
        members = (
            read_dimensions(transaction)
            .drop("member_id")
            .unionByName(incoming.filter(all_not_null("member")))
            .groupBy("dimension", "member")
            .agg(
                F.sum("log_rows").alias("log_rows"),
                F.min("first_arrived_at").alias("first_arrived_at"),
            )
            .withColumn("member_id", xxhash64("member"))
        )
        is_unique = count("*").over(Window.partitionBy("dimension", "member_id")) == 1
        error = raise_error(concat(lit("Another member has the id of "), "member"))
        validated = materialize(
            members.withColumn(
                "member_id", when(is_unique, col("member_id")).otherwise(error)
            )
        )
        run_in_parallel(
            logs.sparkSession,
            *(
                partial(
                    transaction.replace,
                    table,
                    validated.filter(col("dimension") == name),
                )
                for name, table in DIMENSIONS.items()
            ),
        )


def read_dimensions(version: Version) -> DataFrame:
    """Union the four dimension tables, tagging each row with its ``dimension`` name."""
    dimension_dfs = [
        version.read(table).select(lit(name).alias("dimension"), "*")
        for name, table in DIMENSIONS.items()
    ]
    return reduce(DataFrame.unionByName, dimension_dfs)


def log_dimension_tables(
    spark: SparkSession, data_dir: str, dimensions_path: str | None = None
) -> DataFrame:
    """Build the four dimension tables from the full log feed and return their members."""
    store = TableFolder(spark, dimensions_path or scratch_path(spark, "dimensions"))
    load_dimensions(read_table(spark, data_dir, "log_reviews"), store)
    return read_dimensions(store.current())
