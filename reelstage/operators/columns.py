"""Helpers for selecting and reshaping columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode


def column(name: str) -> Column:
    """Return a top-level column by name, escaping any dots or backticks from a file header."""
    return col("`{}`".format(name.replace("`", "``")))


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, without deduplicating rows."""
    return df.select(*map(column, columns))


def flatten_struct(
    df: DataFrame, struct_col: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Expand a struct into top-level columns, after those in ``keep`` (by default all others)."""
    if keep is None:
        keep = [name for name in df.columns if name != struct_col]
    return df.select(*map(column, keep), f"`{struct_col}`.*")


def with_placeholder_row(df: DataFrame, **values: Column) -> DataFrame:
    """Append a row that is null except for ``values``, so totals exist even if ``df`` is empty."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        *(value.alias(name) for name, value in values.items())
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, by blocking predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    parse a document or convert a row twice. A filter on a generator's output can't be pushed down.
    """
    return df.withColumn(name, explode(array(value)))
