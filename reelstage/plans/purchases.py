"""The purchase job: clean source files, load them into the purchase table and export it."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from reelstage import schemas
from reelstage.functions import values
from reelstage.operators import cleaning
from reelstage.operators.columns import project, with_column_no_pushdown
from reelstage.plans.screening import (
    Screened,
    append_report,
    coalesce_record_error,
    validate_files,
)
from reelstage.schemas import PURCHASE_COLUMNS
from reelstage.sources.csv_layout import PositionalLayout
from reelstage.sources.database import DatabaseTable, database_url
from reelstage.sources.datasets import read_table
from reelstage.sources.deliveries import Deliveries
from reelstage.sources.files import STANDARD, Dialect
from reelstage.sources.published import publish_csv
from reelstage.sources.scratch import scratch_path, unique_name
from reelstage.sources.versioned import Table

LOADED = "loaded"
REJECTED = "rejected"
NO_CUSTOMER = "no_customer"

# Header names for the eight columns vary by sender; only the customer column's name is fixed.
PURCHASE_LAYOUT = PositionalLayout(
    PURCHASE_COLUMNS, {"customer_id": schemas.CUSTOMER_HEADER}, exact_text=True
)

PURCHASES = Table("purchases", schemas.PURCHASES)
EXPORT = Table(
    "export",
    schemas.PURCHASE_EXPORT,
    "csv",
    {"header": True, "compression": "none"},
)


class PurchaseTable(Protocol):
    """A target table for purchase loads, such as a ``CatalogTable`` or a ``DatabaseTable``."""

    def create(self) -> None: ...

    def append(self, rows: DataFrame) -> None: ...

    def read(self) -> DataFrame: ...


def stage_purchases(
    spark: SparkSession,
    input_path: str,
    table: PurchaseTable,
    export_path: str,
    *,
    report_path: str | None = None,
    **reading,
) -> DataFrame:
    """Load CSV files into ``table`` and export the full table.

    Returns the per-file report, which is also saved at ``report_path``.
    """
    report_df = append_report(
        load_purchase_files(spark, input_path, table, **reading), report_path
    )
    export_purchases(table.read(), export_path)
    return report_df


def load_purchase_files(
    spark: SparkSession,
    input_path: str,
    table: PurchaseTable,
    *,
    dialect: Dialect = STANDARD,
    time_layouts: Sequence[str] = values.INVOICE_TIME_FORMATS,
) -> DataFrame:
    """Load a CSV file or a directory of them. Every file gets a report row, even if it is empty.

    A file is rejected if its first record isn't the :data:`PURCHASE_LAYOUT` header, or if it isn't
    in the dialect's encoding, which would corrupt the stored codes and descriptions.
    """
    return load_purchases(Deliveries(spark, input_path, dialect), table, time_layouts)


def load_purchases(
    raw: Deliveries | DataFrame,
    table: PurchaseTable,
    time_layouts: Sequence[str] = values.INVOICE_TIME_FORMATS,
) -> DataFrame:
    """Create the table if it doesn't exist and append each ``source_file`` all-or-nothing.

    Nothing is deduplicated: loading a file again adds its rows again. Returns the report.
    """
    table.create()
    validated = screen_purchases(raw, time_layouts)
    table.append(project(validated.rows, PURCHASE_COLUMNS))
    return validated.report


def screen_purchases(
    raw: Deliveries | DataFrame,
    time_layouts: Sequence[str] = values.INVOICE_TIME_FORMATS,
    totals: Sequence[Column] = (),
) -> Screened:
    """Cast purchases, rejecting files with any invalid value and dropping rows with no customer."""

    def validate(rows: DataFrame) -> DataFrame:
        validated_df = with_validation_flags(validate_purchases(rows, time_layouts))
        return validated_df.select(*PURCHASE_COLUMNS, "source_file", "fault", "dropped")

    return validate_files(raw, PURCHASE_LAYOUT, validate, *totals)


def build_purchase_converters(
    time_layouts: Sequence[str] = values.INVOICE_TIME_FORMATS,
) -> dict[str, cleaning.Converter]:
    """Build a type converter for each column. Customer ids can arrive in forms like ``17850.0``."""
    return cleaning.build_converters(schemas.PURCHASE_TABLE, time_layouts) | {
        "customer_id": values.to_key
    }


def validate_purchases(
    raw: DataFrame, time_layouts: Sequence[str] = values.INVOICE_TIME_FORMATS
) -> DataFrame:
    """Cast the eight string columns and add each row's ``outcome``.

    A row without a customer is ``no_customer`` regardless of its other values. Otherwise it is
    ``rejected``, with its invalid columns listed in ``bad_columns``, or ``loaded``. The ``given``
    struct retains the raw strings, with missing-value markers converted to null.
    """
    normalized_df = cleaning.missing_to_null(raw, PURCHASE_COLUMNS)
    typed_df = cleaning.try_conform(
        normalized_df, build_purchase_converters(time_layouts)
    )
    has_customer = col("given.customer_id").isNotNull()
    outcome = when(~has_customer, NO_CUSTOMER).when(col("bad_columns").isNull(), LOADED)
    validated_df = with_column_no_pushdown(
        typed_df, "outcome", outcome.otherwise(REJECTED)
    )
    return validated_df.withColumn(
        "bad_columns", when(has_customer, col("bad_columns"))
    )


def with_validation_flags(validated_df: DataFrame) -> DataFrame:
    """Add ``fault``, the error that rejects the row's whole file, and the ``dropped`` flag."""
    fault = coalesce_record_error(
        validated_df, concat(lit("misfit in "), "bad_columns")
    )
    return validated_df.withColumns(
        {"fault": fault, "dropped": col("outcome") == NO_CUSTOMER}
    )


def export_purchases(purchases: DataFrame, export_path: str) -> DataFrame:
    """Export customer, quantity and price as CSV with a header, and return the export.

    Once fully written, it replaces any previous export directly in ``export_path``.
    """
    publish_csv(project(purchases, EXPORT.schema.names), export_path)
    return read_export(purchases.sparkSession, export_path)


def read_export(spark: SparkSession, export_path: str) -> DataFrame:
    """Read the current export as plain CSV, as a downstream consumer would."""
    return spark.read.csv(export_path, EXPORT.schema, header=True)


def export_through_database(
    purchases: DataFrame, table: DatabaseTable, export_path: str
) -> DataFrame:
    """Append typed purchases to a database table, then export that whole table."""
    table.create()
    table.append(project(purchases, PURCHASE_COLUMNS))
    return export_purchases(table.read(), export_path)


def purchase_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the purchase table into a new database table and return that table's export."""
    purchases_df = read_table(spark, data_dir, "user_purchase")
    with database_url(spark) as url:
        name = unique_name("user_purchase")
        table = DatabaseTable(
            spark, url, name, schemas.PURCHASE_TABLE, split_by="customer_id"
        )
        return export_through_database(
            purchases_df, table, scratch_path(spark, "export")
        )
