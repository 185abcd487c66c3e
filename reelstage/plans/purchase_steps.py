"""Individual steps of the purchase job, run against the archived feed and purchase table.

Steps that write do so in scratch space and return what they wrote, so each is a dry run.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelstage import schemas
from reelstage.operators import cleaning
from reelstage.operators.columns import project
from reelstage.parallel import run_in_parallel
from reelstage.plans import purchases
from reelstage.plans.screening import append_report
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.catalog import CatalogTable, trial_table
from reelstage.sources.datasets import read_table
from reelstage.sources.files import read_avro, read_csv, write_avro, write_csv
from reelstage.sources.scratch import scratch_path, materialize

LOAD_FILE_SCHEMA = schemas.schema(
    **{
        name: schemas.INT if name == "customer_id" else schemas.TEXT
        for name in PURCHASE_COLUMNS
    }
)


def drop_missing_customers(raw_df: DataFrame) -> DataFrame:
    """Convert missing-value markers to null and drop rows with no customer id, without casting."""
    normalized_df = cleaning.missing_to_null(raw_df, PURCHASE_COLUMNS)
    return cleaning.drop_missing_keys(normalized_df, ["customer_id"])


def write_load_file(raw_df: DataFrame, output_path: str, rejects_path: str) -> None:
    """Write rows with an integer customer id as headerless CSV for a database bulk load.

    All other values remain raw strings. Rows whose customer id can't be converted are written,
    with their source file name, to ``rejects_path``.
    """
    df = drop_missing_customers(raw_df).withColumn(
        "given_customer_id", col("customer_id")
    )
    keyed_df = cleaning.key_to_int(df, "customer_id", strict=False)
    has_valid_id = col("customer_id").isNotNull()
    run_in_parallel(
        raw_df.sparkSession,
        lambda: write_csv(
            project(keyed_df.filter(has_valid_id), PURCHASE_COLUMNS),
            output_path,
            header=False,
        ),
        lambda: write_csv(
            keyed_df.filter(~has_valid_id).drop("customer_id"), rejects_path
        ),
    )


def purchase_load_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the load file for the whole purchase feed and read it back by position."""
    path = scratch_path(spark, "load-file")
    raw_df = read_table(spark, data_dir, "purchase_raw")
    write_load_file(raw_df, path, scratch_path(spark, "load-file-rejects"))
    return read_csv(spark, path, LOAD_FILE_SCHEMA, header=False)


def purchases_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that have a customer id. Nulls in other columns are preserved."""
    return project(
        drop_missing_customers(read_table(spark, data_dir, "purchase_raw")),
        PURCHASE_COLUMNS,
    )


def purchase_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer id with its integer value, or null if it can't be converted."""
    df = purchases_with_customer(spark, data_dir).select(
        "invoice_number", col("customer_id").alias("given_customer_id"), "customer_id"
    )
    return cleaning.key_to_int(df, "customer_id", strict=False)


def typed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed to the table schema, nulling invalid values and listing their columns."""
    normalized_df = cleaning.missing_to_null(
        read_table(spark, data_dir, "purchase_raw"), PURCHASE_COLUMNS
    )
    typed_df = cleaning.try_conform(
        normalized_df, purchases.build_purchase_converters()
    )
    return project(typed_df, [*PURCHASE_COLUMNS, "bad_columns"])


def purchase_table_load(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Create a purchase table, load each feed file all-or-nothing, and return the table."""
    with trial_table(spark, schemas.PURCHASE_TABLE) as table:
        report_df = purchases.load_purchases(
            read_table(spark, data_dir, "purchase_raw"), table
        )
        append_report(report_df, report_path or scratch_path(spark, "report"))
        return table.read()


def purchase_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of the purchase table and return the full table export."""
    with _temp_purchase_table(spark, data_dir) as table:
        purchases.load_purchases(read_table(spark, data_dir, "purchase_raw"), table)
        return purchases.export_purchases(table.read(), scratch_path(spark, "export"))


def purchase_export_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export to one path before and after a load, and return what a consumer reads each time."""
    path = scratch_path(spark, "export")

    def export_snapshot(table: CatalogTable, export_no: int) -> DataFrame:
        export_df = purchases.export_purchases(table.read(), path)
        return materialize(export_df.select(lit(export_no).alias("export_no"), "*"))

    with _temp_purchase_table(spark, data_dir) as table:
        first_export_df = export_snapshot(table, 1)
        purchases.load_purchases(read_table(spark, data_dir, "purchase_raw"), table)
        return first_export_df.unionByName(export_snapshot(table, 2))


def recreated_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call ``create`` on a populated table, as every load does, and return its unchanged rows."""
    with _temp_purchase_table(spark, data_dir) as table:
        table.create()
        return table.read()


def appended_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the purchase table with every valid feed row appended."""
    with _temp_purchase_table(spark, data_dir) as table:
        df = purchases.validate_purchases(read_table(spark, data_dir, "purchase_raw"))
        table.append(
            project(df.filter(col("outcome") == purchases.LOADED), PURCHASE_COLUMNS)
        )
        return table.read()


def scanned_purchase_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the export columns from a catalog table using Spark SQL."""
    with _temp_purchase_table(spark, data_dir) as table:
        query = "SELECT customer_id, quantity, unit_price FROM IDENTIFIER(:name)"
        return spark.sql(query, args={"name": table.name})


def purchase_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the customer, quantity and price of every purchase line, including duplicates."""
    return project(
        read_table(spark, data_dir, "user_purchase"), schemas.PURCHASE_EXPORT.names
    )


def purchase_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the purchase table as CSV with a header and read the export back."""
    purchases_df = read_table(spark, data_dir, "user_purchase")
    return purchases.export_purchases(purchases_df, scratch_path(spark, "export"))


def purchases_as_load_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed purchase table as CSV without a header and read it back by position."""
    path = scratch_path(spark, "load-file")
    write_csv(read_table(spark, data_dir, "user_purchase"), path, header=False)
    return read_csv(spark, path, schemas.PURCHASES, header=False)


def purchases_as_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed purchase table as Avro and read it back using the embedded schema."""
    path = scratch_path(spark, "avro")
    write_avro(read_table(spark, data_dir, "user_purchase"), path)
    return read_avro(spark, path)


@contextmanager
def _temp_purchase_table(spark: SparkSession, data_dir: str) -> Iterator[CatalogTable]:
    with trial_table(spark, schemas.PURCHASE_TABLE) as table:
        table.create()
        table.append(read_table(spark, data_dir, "user_purchase"))
        yield table
