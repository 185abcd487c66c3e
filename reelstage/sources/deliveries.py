"""Read delivered CSV files, tagging each row with the name of its delivery.

A path can be a file, a glob pattern or a directory. Within a directory, a delivery is a single file
or, if multi-part, a ``source_file=<name>`` partition. Deliveries are identified by name only.
"""

import copy
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from reelstage.sources.csv_layout import Layout
from reelstage.sources.csv_scan import Validator, ValidatedRows, CsvScan
from reelstage.sources.files import STANDARD, Dialect
from reelstage.sources.storage import Location

_PARTITION_PATTERN = r"/source_file=([^/]+)/[^/]+$"
# The partition value Spark writes for an empty name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Deliveries:
    """The deliveries at a path. ``listing`` has the ``source_file`` of every file, even empty ones."""

    def __init__(self, spark: SparkSession, path: str, dialect: Dialect = STANDARD):
        self._scan = CsvScan(spark, [str(path)], dialect)
        urls = self._scan.urls
        # Match any scheme and host, followed by two more segments than the input path has.
        too_deep_pattern = (
            rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{Location(spark, path).depth() + 2}}}"
        )
        delivery_urls = pc.replace_substring_regex(urls, _PARTITION_PATTERN, "/parts")
        if nested_urls := urls.filter(
            pc.match_substring_regex(delivery_urls, too_deep_pattern)
        ):
            raise ValueError(
                f"{path} may hold only files and source_file=<name> folders, not {nested_urls[0]}."
            )
        files_df = spark.createDataFrame(pa.table({"url": urls}))
        self.listing = files_df.select(
            extract_delivery_name(col("url")).alias("source_file")
        )

    def read(self, layout: Layout) -> DataFrame:
        """Read the layout's columns as strings, adding ``source_file`` and ``record_fault``.

        See :meth:`CsvScan.read` for the possible faults. Each file is parsed independently.
        """
        df = self._scan.read(
            layout, source_file=extract_delivery_name(col("_metadata.file_path"))
        )
        return df.select(
            "record.*", "tags.source_file", col("fault").alias("record_fault")
        )

    def read_once(self, layout: Layout, validator: Validator) -> ValidatedRows:
        """Validate and materialize the rows of :meth:`read` in a single pass over the files.

        ``validator`` must operate row by row, never raise, produce a ``fault`` column and pass
        ``source_file`` through without inspecting it.
        """

        def validate_with_tags(scanned_df: DataFrame) -> DataFrame:
            renamed_df = scanned_df.selectExpr(
                "record.*", "tags AS source_file", "fault AS record_fault"
            )
            return validator(renamed_df).withColumnRenamed("source_file", "tags")

        delivery_name = extract_delivery_name(col("_metadata.file_path"))
        df, may_have_faults = self._scan.read_once(
            layout, validate_with_tags, source_file=delivery_name
        )
        columns = [
            "tags.source_file" if column == "tags" else column for column in df.columns
        ]
        return ValidatedRows(df.select(columns), may_have_faults)

    def not_in(self, ledger_df: DataFrame, at_once: int) -> Iterator["Deliveries"]:
        """Yield batches of deliveries missing from the ledger's ``source_file``, ordered by name.

        The anti join runs in Spark. Only the current batch's names are collected to the driver,
        to restrict the scan to its files.
        """
        name_col = col("source_file")
        new_df = self.listing.join(
            ledger_df.select(name_col), "source_file", "anti"
        ).distinct()
        pending_df = new_df
        while names := [
            row.source_file for row in pending_df.orderBy(name_col).take(at_once)
        ]:
            batch = copy.copy(self)
            batch.listing = self.listing.filter(name_col.isin(names))
            batch._scan = self._scan.only(
                extract_delivery_name(col("_metadata.file_path")).isin(names)
            )
            yield batch
            if len(names) < at_once:
                break
            pending_df = new_df.filter(name_col > names[-1])


def extract_delivery_name(url: Column) -> Column:
    """Extract the delivery name from a file URL."""
    # Spark escapes the name twice: once for the partition directory and again for the URL.
    partition_value = _percent_decode(
        _percent_decode(regexp_extract(url, _PARTITION_PATTERN, 1))
    )
    return (
        when(
            ~url.rlike(_PARTITION_PATTERN),
            _percent_decode(substring_index(url, "/", -1)),
        )
        .when(url.contains(f"/source_file={_HIVE_DEFAULT_PARTITION}/"), "")
        .otherwise(partition_value)
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs and percent signs that start no valid escape."""
    escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
