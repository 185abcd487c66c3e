"""Readers and writers for CSV and Avro files."""

from collections.abc import Sequence
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when
from pyspark.sql.types import StructType

from reelstage.operators.cleaning import conform_schema, with_inferred_types
from reelstage.sources.csv_layout import (
    NO_RECORDS,
    NamedLayout,
    PositionalLayout,
    HeaderlessLayout,
    Layout,
)
from reelstage.sources.csv_scan import CsvScan
from reelstage.sources.csv_text import Dialect

# Spark's built-in Avro format. Unlike the short name "avro", it needs no extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
# Writer option that sets the output file name prefix.
FILE_PREFIX_KEY = "mapreduce.output.basename"

# RFC 4180, as exported by databases and spreadsheets.
STANDARD = Dialect(escape='"', multiline=True)
# RFC 4180 without multiline values, so malformed quoting affects only its own line.
SINGLE_LINE = Dialect(escape='"', multiline=False)
# Spark's default output: one record per line, with backslash-escaped quotes.
BACKSLASH = Dialect(escape="\\", multiline=False)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    columns: Sequence[str] | None = None,
    header: bool = True,
    dialect: Dialect = STANDARD,
) -> DataFrame:
    """Read CSV files of any size in parallel. Empty or missing fields become null.

    By default, column names come from the header, all columns are strings, and all files must share
    the same header. ``columns`` selects columns by name from each file's header. ``schema`` maps
    columns by position and casts them. A header mismatch, malformed quoting, an extra field or an
    invalid cast fails the query, so rows are never silently dropped or misread.
    """
    if columns and (schema or not header):
        raise ValueError(
            "Columns are found by a header, and a schema binds by position."
        )
    scan = CsvScan(spark, path if isinstance(path, list) else [str(path)], dialect)
    layout = (
        NamedLayout(columns)
        if columns
        else _build_positional_layout(scan, schema, header)
    )
    fault = col("fault")
    read_error = raise_error(format_string("Cannot read %s: %s.", "tags.file", fault))
    is_record = (
        when(fault.isNull(), True)
        .when(fault == NO_RECORDS, False)
        .otherwise(read_error)
    )
    raw_df = (
        scan.read(layout, file=col("_metadata.file_name"))
        .filter(is_record)
        .select("record.*")
    )
    if schema is None:
        return raw_df
    return conform_schema(
        raw_df, {f.name: methodcaller("try_cast", f.dataType) for f in schema}
    )


def read_csv_inferred(
    spark: SparkSession, path: str | list[str], **read_options
) -> DataFrame:
    """Read with :func:`read_csv`, converting missing-value markers to null and inferring types.

    Types are inferred in one aggregation over all values. Large files are pre-scanned only once
    for both inference and reading.
    """
    return with_inferred_types(read_csv(spark, path, **read_options))


def write_csv(
    df: DataFrame, path: str, *, header: bool = True, dialect: Dialect = STANDARD
) -> None:
    """Write uncompressed CSV files to a new directory, with nulls as empty fields."""
    df.write.options(header=header, compression="none", **dialect.options).csv(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Write Avro files to a new directory. Fail without writing if ``path`` exists."""
    df.write.format(AVRO_FORMAT).mode("errorifexists").save(path)


def read_avro(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory of Avro files."""
    return spark.read.load(path, format=AVRO_FORMAT, schema=schema)


def _build_positional_layout(
    scan: CsvScan, schema: StructType | None, header: bool
) -> Layout:
    """Build a positional layout, disambiguating empty or duplicate names by index as Spark does."""
    if schema is not None:
        return (
            PositionalLayout(schema.names) if header else HeaderlessLayout(schema.names)
        )
    labels = scan.first_header()
    if not header:
        return HeaderlessLayout([f"_c{index}" for index in range(len(labels))])
    lowercase_labels = [label.lower() for label in labels]
    names = [
        (
            label
            if label and lowercase_labels.count(label.lower()) == 1
            else f"{label or '_c'}{index}"
        )
        for index, label in enumerate(labels)
    ]
    return PositionalLayout(names, dict(zip(names, labels)))
