"""Cleaning and type conversion for raw string columns."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    nullif,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from reelstage.functions import values
from reelstage.functions.nulls import all_not_null
from reelstage.operators.columns import column, with_column_no_pushdown

Converter = Callable[[Column], Column]


def empty_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace empty strings with null in the given columns."""
    return df.withColumns(
        {name: values.null_if_empty(column(name)) for name in columns}
    )


def missing_to_null(
    df: DataFrame,
    columns: Sequence[str],
    markers: Collection[str] = values.MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers such as ``N/A`` with null in the given columns."""
    literals = [lit(marker) for marker in markers]
    return df.withColumns(
        {name: values.null_if_missing(column(name), literals) for name in columns}
    )


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null or NaN. Nulls in other columns are allowed."""
    quoted_keys = [f"`{key}`" for key in keys]
    return df.filter(all_not_null(*quoted_keys)).dropna(subset=quoted_keys)


def key_to_int(df: DataFrame, key: str, *, strict: bool = True) -> DataFrame:
    """Convert a numeric or numeric-string key to an integer, truncating toward zero.

    Non-numeric values and 32-bit overflows fail the job, or become null if ``strict`` is false.
    """
    raw = column(key).cast("string")
    converted = values.to_key(raw)
    return df.withColumn(
        key, _raise_on_failed_conversion(converted, raw, key) if strict else converted
    )


def parse_date(
    df: DataFrame, name: str, layout: str = values.LOG_DATE_FORMAT
) -> DataFrame:
    """Parse a string column as a date in the format ``layout``. Invalid dates become null."""
    return with_column_no_pushdown(df, name, values.to_date(column(name), layout))


def build_converters(
    schema: StructType, time_formats: Sequence[str] = values.INVOICE_TIME_FORMATS
) -> dict[str, Converter]:
    """Build a converter from string to each field's type. Invalid values convert to null."""
    return {
        field.name: _build_converter(field.dataType, time_formats) for field in schema
    }


def conform_schema(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Rename string columns by position and convert their types, like a database bulk load.

    The job fails on the first value that cannot be converted.
    """
    renamed = df.toDF(*converters)
    return renamed.select(
        *(
            _raise_on_failed_conversion(
                convert(column(name)), column(name), name
            ).alias(name)
            for name, convert in converters.items()
        )
    )


def try_conform(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Convert the given string columns, setting invalid values to null instead of failing.

    ``bad_columns`` is a comma-separated list of the columns that failed conversion, or null if
    none did. The ``given`` struct preserves the raw strings. Other columns pass through.
    """
    typed = df.withColumns(
        {
            **{name: convert(column(name)) for name, convert in converters.items()},
            "given": struct(*map(column, converters)),
        }
    )
    invalid_columns = [
        when(column(name).isNull() & col("given")[name].isNotNull(), name)
        for name in converters
    ]
    return typed.withColumn(
        "bad_columns", nullif(concat_ws(",", *invalid_columns), lit(""))
    )


def infer_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) that fits each column.

    Returns one row per ``by`` group and ``column_name``, with missing and non-missing counts. A
    column with no values is ``double``. All values are scanned in a single aggregation.
    """
    summaries = []
    for name in columns:
        raw = column(name)
        type_index = (
            when(raw.isNull(), None)
            .when(~values.is_decimal(raw), 2)
            .when(values.to_integer(raw, LongType()).isNull(), 1)
            .otherwise(0)
        )
        type_names = array(lit("bigint"), lit("double"), lit("string"))
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                type_names[coalesce(F.max(type_index), lit(1))].alias("inferred_type"),
                (count("*") - count(raw)).alias("missing_count"),
                count(raw).alias("value_count"),
            )
        )
    grouped = (
        missing_to_null(df, columns)
        .groupBy(*by)
        .agg(array(*summaries).alias("_columns"))
    )
    return grouped.select(*by, inline("_columns"))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Replace missing-value markers with null and cast each string column to its inferred type."""
    inferred = infer_types(df, df.columns).collect()
    return missing_to_null(df, df.columns).select(
        *(column(row.column_name).cast(row.inferred_type) for row in inferred)
    )


def _build_converter(data_type: DataType, time_formats: Sequence[str]) -> Converter:
    if isinstance(data_type, VarcharType):
        return lambda raw: values.to_varchar(raw, data_type.length)
    if isinstance(data_type, IntegralType):
        return lambda raw: values.to_integer(raw, data_type)
    if isinstance(data_type, DecimalType):
        return lambda raw: values.to_decimal(raw, data_type)
    if isinstance(data_type, TimestampNTZType):
        return lambda raw: values.to_time(raw, time_formats)
    if isinstance(data_type, StringType):
        return lambda raw: raw
    raise ValueError(f"No conversion from text to {data_type.simpleString()}.")


def _raise_on_failed_conversion(converted: Column, raw: Column, name: str) -> Column:
    message = concat(lit(f"Value does not fit column {name}: "), raw)
    return coalesce(converted, when(raw.isNotNull(), raise_error(message)))
