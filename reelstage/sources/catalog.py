"""Typed tables in the Spark catalog."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelstage import settings
from reelstage.sources.scratch import scratch_path, unique_name


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table that is external if ``location`` is set and managed otherwise."""

    spark: SparkSession
    name: str
    schema: StructType
    location: str | None = None

    def create(self) -> None:
        """Create the table if it does not exist. An existing table is left unchanged."""
        columns = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet"
        )
        if self.location:
            statement += " LOCATION '{}'".format(self.location.replace("'", r"\'"))
        self.spark.sql(statement, args={"name": self.name})

    def append(self, df: DataFrame) -> None:
        """Append rows by column position, keeping duplicates. A failed write adds no rows."""
        df.write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including external writes. Supports filter pushdown."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


def get_external_location(spark: SparkSession, name: str) -> str | None:
    """Return a table location that later sessions can find, or None if the catalog is persistent.

    Without a metastore, Spark loses table metadata between sessions and cannot create a managed
    table over the leftover directory.
    """
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return None
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not settings.is_single_machine(spark):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to a folder that all executors share."
        )
    return f"{warehouse_dir}/{name}"


@contextmanager
def trial_table(spark: SparkSession, schema: StructType) -> Iterator[CatalogTable]:
    """Yield a uniquely named temporary table in scratch space, without creating it.

    The table is dropped from the catalog on exit. DataFrames already read from it remain valid.
    """
    table = CatalogTable(
        spark, unique_name("trial"), schema, scratch_path(spark, "table")
    )
    try:
        yield table
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": table.name})
