"""Parse uploads that were archived as raw text, one row per physical line.

Lines are parsed within their existing partitions, so one large upload gets the same parallelism as
many small ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    min_by,
    size,
    transform,
    trim,
    when,
)

from reelstage import schemas
from reelstage.functions import csv
from reelstage.functions.values import null_if_empty
from reelstage.operators.cleaning import missing_to_null
from reelstage.operators.joins import lookup_join
from reelstage.operators.records import BLOCK_LINES, assemble_records
from reelstage.parallel import run_in_parallel
from reelstage.schemas import CUSTOMER_HEADER, PURCHASE_COLUMNS
from reelstage.sources.csv_layout import TOO_MANY_FIELDS
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import scratch_path, materialize
from reelstage.sources.versioned import Table, TableFolder

REVIEW_COLUMNS = ["cid", "id_review", "review_str"]
CUSTOMER_POSITION = PURCHASE_COLUMNS.index("customer_id")

INVALID_FILES = Table("faulty_files", schemas.string_schema(["source_file", "fault"]))
MALFORMED_LINES = Table("malformed_lines", schemas.FILE_LINES)


def parse_review_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, column ``names`` and the index of each review column.

    ``<column>_at`` is zero-based, or -1 if the column is missing from the header.
    """
    first_lines = lines.groupBy("source_file").agg(
        F.min("line_no").alias("header_line"),
        min_by("line_text", "line_no").alias("header"),
    )
    names = transform(csv.split_backslash_fields(col("header")), csv.backslash_value)
    headers = first_lines.withColumn(
        "names", coalesce(names, array().cast("array<string>"))
    )
    column_indexes = {
        f"{name}_at": array_position("names", name).cast("int") - 1
        for name in REVIEW_COLUMNS
    }
    return headers.withColumns(column_indexes).drop("header")


def review_field(fields: Column, position: Column) -> Column:
    """Return the field value at ``position``, or null if it is empty or missing."""
    return null_if_empty(csv.backslash_value(get(fields, position)))


def scan_review_lines(lines: DataFrame, error_store: TableFolder) -> DataFrame:
    """Parse review files with one record per line, resolving columns from each file's header.

    A line with an unclosed, stray or doubled quote is flagged ``malformed`` and has null values.
    Malformed lines and files with missing header columns are recorded in ``error_store``.
    """
    headers = materialize(parse_review_headers(lines))
    data_lines = lookup_join(
        lines, headers.drop("names"), ["source_file"], "inner"
    ).filter((col("line_no") > col("header_line")) & (trim("line_text") != ""))
    parsed_lines = data_lines.withColumn(
        "fields", csv.split_backslash_fields(col("line_text"))
    )
    missing_columns = [when(col(f"{name}_at") < 0, name) for name in REVIEW_COLUMNS]
    header_errors = headers.filter(coalesce(*missing_columns).isNotNull()).withColumn(
        "fault", concat(lit("header lacks "), concat_ws(",", *missing_columns))
    )
    with error_store.change() as txn:
        run_in_parallel(
            lines.sparkSession,
            lambda: txn.append(INVALID_FILES, header_errors),
            lambda: txn.append(
                MALFORMED_LINES,
                data_lines.filter(~csv.is_valid_backslash_line(col("line_text"))),
            ),
        )
    return parsed_lines.select(
        "source_file",
        "line_no",
        *(
            review_field(col("fields"), col(f"{name}_at")).alias(name)
            for name in REVIEW_COLUMNS
        ),
        col("fields").isNull().alias("malformed"),
    )


def review_csv_scan(
    spark: SparkSession, data_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Return all records from the archived review uploads, with values as strings."""
    error_store = TableFolder(spark, findings_path or scratch_path(spark, "findings"))
    return scan_review_lines(
        read_table(spark, data_dir, "review_csv_lines"), error_store
    )


def is_purchase_header(fields: Column) -> Column:
    """Check whether a record has eight fields, with the customer header in the right position."""
    customer_field = csv.unquote_doubled_quote_field(get(fields, CUSTOMER_POSITION))
    return (size(fields) == len(PURCHASE_COLUMNS)) & (customer_field == CUSTOMER_HEADER)


def scan_purchase_lines(
    lines: DataFrame, error_store: TableFolder, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Parse purchase files with doubled-quote escaping and multiline fields.

    Missing-value markers become null. A file with invalid quoting, an invalid header or a record
    with too many fields yields no rows and is recorded in ``error_store`` with the reason.
    ``record_no`` starts at 1 in each file.
    """
    assembled = assemble_records(
        lines.withColumn("block", floor(col("line_no") / block_lines))
    )
    records = assembled.records.withColumn(
        "fields", csv.split_doubled_quote_fields(col("text"))
    )
    field_count = size("fields")
    is_header = col("record_no") == 0

    def extract_field(position: int) -> Column:
        return csv.unquote_doubled_quote_field(get("fields", position))

    error = when(is_header & ~is_purchase_header(col("fields")), "wrong header").when(
        field_count > len(PURCHASE_COLUMNS), TOO_MANY_FIELDS
    )
    parsed_records = materialize(
        records.select(
            "source_file",
            "record_no",
            *(
                extract_field(position).alias(name)
                for position, name in enumerate(PURCHASE_COLUMNS)
            ),
            error.alias("fault"),
        )
    )
    errors = (
        parsed_records.select("source_file", "fault")
        .unionByName(assembled.files)
        .dropna()
    )
    with error_store.change() as txn:
        rejected_files = txn.append(
            INVALID_FILES,
            errors.groupBy("source_file").agg(F.max("fault").alias("fault")),
        )
    valid_records = lookup_join(
        parsed_records.filter(~is_header),
        rejected_files.select("source_file"),
        ["source_file"],
        "anti",
    )
    return missing_to_null(valid_records.drop("fault"), PURCHASE_COLUMNS)


def purchase_csv_scan(
    spark: SparkSession, data_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Return all records from the valid archived purchase uploads, with values as strings."""
    error_store = TableFolder(spark, findings_path or scratch_path(spark, "findings"))
    return scan_purchase_lines(
        read_table(spark, data_dir, "purchase_csv_lines"), error_store
    )
