"""A strict CSV reader that splits large files, even if they contain multiline values.

Spark's built-in reader processes such a file in one task, tolerates malformed quoting and lets an
unclosed quote consume subsequent rows. This reader parses small files in one pass without a
shuffle, and large files in three steps:

1. Profile the quoting of each split for both possible start states: inside and outside a quoted
   value. This produces one small summary row per split.
2. Combine the profiles of each file in order to resolve each split's actual start state and file
   header, and to reassemble records that cross split boundaries.
3. Parse each split into fields without a shuffle.

Only one record's text per split is shuffled or materialized. The small-file and large-file paths
produce the same rows and errors.

Jobs that materialize their output can use :meth:`CsvScan.read_once`, which needs only one pass.
Step 1 then also parses each split speculatively, using a predicted state and header (Ge et al.,
"Speculative distributed CSV data parsing for big data analytics", 2019). Step 2 verifies each
prediction, and step 3 reparses only the mispredicted splits.
"""

import codecs
import copy
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    expr,
    first,
    lag,
    last,
    lit,
    max_by,
    nullif,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from reelstage import schemas, settings
from reelstage.operators.records import with_previous_states
from reelstage.sources import csv_tasks
from reelstage.sources.csv_layout import (
    BROKEN_QUOTING,
    NO_RECORDS,
    WRONG_ENCODING,
    ColumnMapping,
    Layout,
)
from reelstage.sources.csv_text import Dialect, split_records
from reelstage.sources.scratch import (
    MaterializedTable,
    measure,
    materialize,
    total_bytes,
)
from reelstage.sources.storage import Location, list_input_files
from reelstage.sources.versioned import create_empty_df

_COMPRESSED_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_SPLIT_KEYS = ["file", "split"]
_MIB = 1024 * 1024
# Maximum size of a split's head or tail kept in its profile, until more is known to be needed.
_EDGE_BYTES = _MIB
_PEEK_BYTES = 64 * 1024
_PEEK_THREADS = 32
_SPLIT_PROFILE_TYPE = from_arrow_type(csv_tasks.SPLIT_PROFILE_TYPE)
_HAS_ROWS = "fault IS NULL AND records > 1"
_NEEDS_REPARSE = f"{_HAS_ROWS} AND NOT is_guessed"

Validator = Callable[[DataFrame], DataFrame]


class ValidatedRows(NamedTuple):
    """Materialized ``rows``. If ``may_have_faults`` is false, ``fault`` is null in every row."""

    rows: DataFrame
    may_have_faults: bool


def materialize_validated(rows: DataFrame) -> ValidatedRows:
    materialized = measure(rows, faults=count("fault"))
    return ValidatedRows(materialized.frame, materialized.metrics["faults"] > 0)


class CsvScan:
    """A recursive scan of the non-hidden files under the given paths or glob patterns.

    Files are listed at construction time. ``urls`` contains all of them, including empty files.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str], dialect: Dialect):
        self.spark = spark
        self.paths = list(paths)
        self.dialect = dialect
        self._is_chosen = lit(True)
        try:
            self._files = spark.read.load(
                self.paths, "binaryFile", recursiveFileLookup=True
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(error.getMessageParameters()["path"]) from error
            raise
        self.urls = list_input_files(self._files)

    def only(self, condition: Column) -> "CsvScan":
        """Return a scan filtered by a ``_metadata`` predicate. Excluded files are not opened."""
        filtered_scan = copy.copy(self)
        filtered_scan._is_chosen = self._is_chosen & condition
        return filtered_scan

    def first_header(self) -> list[str]:
        """Return one file's header. It must be valid and end within the large-file threshold."""
        for (path,) in self._files.where(self._is_chosen).select("path").take(1):
            for size in (_PEEK_BYTES, settings.large_file_bytes(self.spark)):
                if header := self._header(path, size):
                    return header
        raise ValueError(f"Found no sound header in {', '.join(self.paths)}.")

    def read(self, layout: Layout, **tags: Column) -> DataFrame:
        """Read each record as a ``record`` struct of strings, a ``tags`` struct and a ``fault``.

        ``tags`` are expressions on a file's ``_metadata``. Empty or missing fields are null, and
        empty lines and a leading byte-order mark are skipped. Record-level errors are too many
        fields, malformed quoting in a single-line dialect, and invalid encoding if the layout sets
        ``exact_text``. Every non-empty file produces at least one row: a file with an invalid
        header, malformed quoting or no records produces a single row of null fields with the
        reason in ``fault``.
        """
        tagged = _build_tags_struct(tags)
        if not (scans := self._line_scans()):
            return self._rows(layout, tagged)
        splits = self._plan_splits(
            scans, self._survey(scans, _EDGE_BYTES), layout, tagged
        )
        return self._rows(layout, tagged, splits, scans)

    def read_once(
        self, layout: Layout, validate: Validator, **tags: Column
    ) -> ValidatedRows:
        """Validate and materialize the rows of :meth:`read` in a single pass over the files.

        ``validate`` must operate row by row, never raise, produce a ``fault`` column and pass
        ``tags`` through without inspecting it. A large file is reread only if its columns differ
        from the largest file's, or if a split is mispredicted or hits a record over 1 MiB.
        Rereading does not affect the result.
        """
        tagged = _build_tags_struct(tags)
        if not (scans := self._line_scans()):
            return materialize_validated(validate(self._rows(layout, tagged)))
        speculate = partial(
            csv_tasks.guess_splits, limit=_EDGE_BYTES, binding=self._usual(layout)
        )
        dfs = [
            self._cut(
                lines_df,
                partial(speculate, line_end=line_end),
                layout,
                _SPLIT_PROFILE_TYPE,
            )
            for line_end, lines_df in scans.items()
        ]
        is_data_row = col("tags.if_outside.records").isNull()
        error_count = count(when(is_data_row, col("fault")))
        speculative = measure(validate(_to_records(dfs, layout)), faults=error_count)
        profiles_df = speculative.frame.where(~is_data_row).select("tags.*")
        splits = self._plan_splits(scans, profiles_df, layout, tagged)

        reparse_files = splits.metrics["unread"]
        rescans = {
            line_end: lines_df.where(col("file").isin(reparse_files))
            for line_end, lines_df in scans.items()
        }
        remaining = materialize_validated(
            validate(
                self._rows(layout, tagged, splits, rescans if reparse_files else {})
            )
        )
        key_columns = {key: col(f"tags.{key}") for key in _SPLIT_KEYS}
        rows = (
            speculative.frame.where(is_data_row).withColumns(key_columns).drop("tags")
        )
        verified_dfs = _join_split_metadata(rows, splits, f"{_HAS_ROWS} AND is_guessed")
        dfs = [df.select(remaining.rows.columns) for df in verified_dfs]
        result_df = reduce(DataFrame.union, dfs, remaining.rows)
        return ValidatedRows(
            result_df, remaining.may_have_faults or speculative.metrics["faults"] > 0
        )

    def _rows(
        self,
        layout: Layout,
        tagged: Column,
        splits: MaterializedTable | None = None,
        scans: dict[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Parse small files, boundary records and splits without a verified speculative parse."""
        files_df = self._files.where(self._is_chosen & ~self._is_large()).select(
            "content", tagged
        )
        parse = partial(self._cut, layout=layout, tags=files_df.schema["tags"].dataType)
        dfs = []
        if splits:
            files_df = files_df.unionByName(
                _boundary_records_as_files(splits.frame, layout)
            )
            invalid_files_df = splits.frame.where("is_first AND fault IS NOT NULL")
            dfs.append(invalid_files_df.select("tags", "fault"))
            dfs += [
                parse(enriched_df, partial(csv_tasks.read_splits, line_end=line_end))
                for line_end, lines_df in scans.items()
                for enriched_df in _join_split_metadata(
                    lines_df, splits, _NEEDS_REPARSE
                )
            ]
        parsed_files_df = parse(files_df, partial(csv_tasks.read_whole, layout=layout))
        return _to_records([parsed_files_df, *dfs], layout)

    def _cut(
        self, df: DataFrame, task: Callable, layout: Layout, tags: DataType
    ) -> DataFrame:
        fields = schemas.string_schema(
            [f"field{index}" for index in range(len(layout.columns))]
        )
        schema = schemas.schema(fields, tags=tags, fault=schemas.TEXT)
        return df.mapInArrow(partial(task, dialect=self.dialect), schema)

    def _header(self, path: str, size: int) -> list[str] | None:
        """Parse the first record from the first ``size`` bytes of a file."""
        prefix = Location(self.spark, path).peek(size)
        lines = (
            prefix[: max(map(prefix.rfind, b"\r\n")) + 1]
            if len(prefix) == size
            else prefix
        )
        return split_records(
            lines.removeprefix(codecs.BOM_UTF8) + b"\n", self.dialect
        ).header()

    def _usual(self, layout: Layout) -> ColumnMapping:
        """Return the largest file's column mapping, or layout order if its header is invalid."""
        (path,) = self._large_files().agg(max_by("path", "length")).first()
        mapping = layout.bind(self._header(path, _PEEK_BYTES))
        num_columns = len(layout.columns)
        return (
            ColumnMapping(list(range(num_columns)), num_columns)
            if mapping.fault
            else mapping
        )

    def _large_files(self) -> DataFrame:
        return self._files.where(self._is_chosen & self._is_large())

    def _is_large(self) -> Column:
        """Build a predicate for files that may not fit in one row, including any compressed file."""
        is_oversized = col("_metadata.file_size") > settings.large_file_bytes(
            self.spark
        )
        return is_oversized | col("_metadata.file_name").rlike(_COMPRESSED_PATTERN)

    def _may_have_large_files(self) -> bool:
        """Check the file listing's statistics to avoid planning a query for small inputs."""
        size = int(
            str(self._files._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        is_compressed = pc.match_substring_regex(self.urls, _COMPRESSED_PATTERN)
        return (
            size > settings.large_file_bytes(self.spark) or is_compressed.true_count > 0
        )

    def _line_scans(self) -> dict[str, DataFrame]:
        """Return text scans of the large files, if any, keyed by line separator.

        Either separator produces the same records, but a file without line feeds would be read as
        one line. The separator is therefore detected from the start of each file, which requires
        collecting one path per large file to the driver.
        """
        if (
            not self._may_have_large_files()
            or (large_files_df := self._large_files()).isEmpty()
        ):
            return {}
        is_oversized = col("length") > settings.large_file_bytes(self.spark)
        oversized_files = collect_list(when(is_oversized, struct(_file(), "path")))
        size, files = large_files_df.agg(F.sum("length"), oversized_files).first()

        def uses_cr_separator(path: str) -> bool:
            prefix = Location(self.spark, path).peek(_PEEK_BYTES)
            return prefix.count(b"\r") > 2 * prefix.count(b"\n")

        with ThreadPoolExecutor(_PEEK_THREADS) as pool:
            cr_flags = pool.map(uses_cr_separator, [file.path for file in files])
            cr_files = [file.file for file, uses_cr in zip(files, cr_flags) if uses_cr]
        session = _with_fixed_splits(self.spark, size)

        def read_lines(line_end: str, condition: Column) -> DataFrame:
            text_df = session.read.text(
                self.paths, lineSep=line_end, recursiveFileLookup=True
            )
            split = col("_metadata.file_block_start").alias("split")
            filtered_df = text_df.where(self._is_chosen & self._is_large() & condition)
            lines_df = filtered_df.select(_file(), split, "value")
            # Rebind to the caller's session; the cloned session would start its own Python workers.
            return create_empty_df(self.spark, lines_df.schema).union(lines_df)

        scans = {"\n": read_lines("\n", ~_file().isin(cr_files))}
        return (
            scans | {"\r": read_lines("\r", _file().isin(cr_files))}
            if cr_files
            else scans
        )

    def _survey(self, scans: dict[str, DataFrame], limit: float) -> DataFrame:
        task = partial(csv_tasks.survey_splits, dialect=self.dialect, limit=limit)
        profile_dfs = [
            lines_df.mapInArrow(partial(task, line_end=line_end), _SPLIT_PROFILE_TYPE)
            for line_end, lines_df in scans.items()
        ]
        return reduce(DataFrame.unionByName, profile_dfs)

    def _plan_splits(
        self,
        scans: dict[str, DataFrame],
        profiles_df: DataFrame,
        layout: Layout,
        tagged: Column,
    ) -> MaterializedTable:
        """Resolve split boundaries from profiles, rereading splits with an oversized head or tail."""
        files_df = self._large_files().select(_file(), tagged)

        def collect_file_ids(condition: str) -> Column:
            return collect_set(when(expr(condition), col("file")))

        def build_plan(df: DataFrame) -> MaterializedTable:
            # Spark has relisted the paths; the join excludes files added since the first listing.
            resolved_df = _resolve_split_boundaries(
                df.join(files_df.hint("merge"), "file")
            )
            validated_df = _validate_splits(resolved_df, layout, self.dialect)
            incomplete_files = collect_file_ids("lacks_edge")
            reparse_files = collect_file_ids(_NEEDS_REPARSE)
            size = total_bytes(validated_df.select("tags", "places", *_SPLIT_KEYS))
            return measure(
                validated_df, lacking=incomplete_files, unread=reparse_files, size=size
            )

        materialized_df = materialize(profiles_df)
        splits = build_plan(materialized_df)
        if not splits.metrics["lacking"]:
            return splits
        rescan_keys_df = broadcast(
            splits.frame.where("lacks_edge").select(*_SPLIT_KEYS)
        )
        file_filter = col("file").isin(splits.metrics["lacking"])
        rescans = {
            line_end: lines_df.where(file_filter).join(
                rescan_keys_df, _SPLIT_KEYS, "semi"
            )
            for line_end, lines_df in scans.items()
        }
        reprofiled_df = self._survey(rescans, math.inf)
        return build_plan(
            materialized_df.join(rescan_keys_df, _SPLIT_KEYS, "anti").unionByName(
                reprofiled_df
            )
        )


def _build_tags_struct(tags: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in tags.items())).alias("tags")


def _to_records(dfs: list[DataFrame], layout: Layout) -> DataFrame:
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    fields = (
        col(f"field{index}").alias(name) for index, name in enumerate(layout.columns)
    )
    fault = col("fault") if layout.exact_text else nullif("fault", lit(WRONG_ENCODING))
    return rows.select(struct(*fields).alias("record"), "tags", fault.alias("fault"))


def _file() -> Column:
    return xxhash64("_metadata.file_path").alias("file")


def _with_fixed_splits(spark: SparkSession, size: int) -> SparkSession:
    """Clone the session, pinning the split size Spark would currently use for ``size`` bytes.

    Spark derives the split size from the core count, which changes as executors are added or
    removed. Parsing and profiling must use identical splits.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = max(
        size // spark.sparkContext.defaultParallelism + 1, conf.filesOpenCostInBytes()
    )
    split_bytes = min(bytes_per_core, conf.filesMaxPartitionBytes())
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def _resolve_split_boundaries(profiles_df: DataFrame) -> DataFrame:
    """Resolve each split's quote state and reassemble its boundary record (``seam``).

    The boundary record is the first record that ends in the split. A window partition holds one
    row per split of a file, or a few thousand rows per terabyte.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    unbounded = Window.unboundedPreceding, Window.unboundedFollowing
    full_window = file_window.rowsBetween(*unbounded)
    preceding_window = file_window.rowsBetween(unbounded[0], -1)
    transitions = {
        f"from_{state}": col(f"if_{state}.inside") for state in ("outside", "inside")
    }
    starts_in_quotes = col("before_if_outside").alias("enters_inside")
    scan = when(starts_in_quotes, col("if_inside")).otherwise(col("if_outside"))
    is_malformed = bool_or(scan.stray).over(full_window) | last(scan.inside).over(
        full_window
    )
    resolved_df = with_previous_states(
        profiles_df.withColumns(transitions), file_window
    ).select(
        *_SPLIT_KEYS,
        "tags",
        "guess",
        starts_in_quotes,
        scan.records.alias("records"),
        is_malformed.alias("is_broken"),
        (~is_malformed & (scan["head"].isNull() | scan["tail"].isNull())).alias(
            "lacks_edge"
        ),
        (row_number().over(file_window) == 1).alias("is_first"),
        coalesce(F.sum(scan.records).over(preceding_window), lit(0)).alias(
            "records_before"
        ),
        F.sum(scan.records).over(full_window).alias("records_in_file"),
        concat(lag(scan["tail"], 1, b"").over(file_window), scan["head"]).alias(
            "piece"
        ),
    )
    record_window = (
        Window.partitionBy("file", "records_before")
        .orderBy("split")
        .rowsBetween(*unbounded)
    )
    boundary_record = array_join(
        collect_list(col("piece").cast("string")).over(record_window), ""
    )
    assembled_df = resolved_df.withColumn(
        "seam", when(col("records") > 0, boundary_record)
    ).drop("piece")
    return assembled_df.withColumn(
        "header", first("seam", ignorenulls=True).over(full_window)
    )


def _validate_splits(
    splits_df: DataFrame, layout: Layout, dialect: Dialect
) -> DataFrame:
    """Add each split's column mapping (``places``, ``width``) and file-level error (``fault``).

    ``is_guessed`` marks splits speculatively parsed with the correct mapping and start state.
    """
    map_header = arrow_udf(
        csv_tasks.make_header_mapper(layout, dialect),
        from_arrow_type(csv_tasks.COLUMN_MAPPING_TYPE),
    )
    fallback_header = when(col("is_broken"), '"').otherwise("")
    header = coalesce(nullif("header", lit("")), fallback_header).cast("binary")
    fault = coalesce(
        "binding.fault",
        when(col("is_broken"), BROKEN_QUOTING),
        when(col("records_in_file") == int(layout.has_header), NO_RECORDS),
    )
    mapped_df = splits_df.withColumn("binding", map_header(header))
    fields = "binding.places", "binding.width"
    is_verified = col("guess").eqNullSafe(struct("enters_inside", *fields))
    return mapped_df.select(
        "*", *fields, fault.alias("fault"), is_verified.alias("is_guessed")
    )


def _boundary_records_as_files(splits_df: DataFrame, layout: Layout) -> DataFrame:
    """Convert each boundary record of a valid file into the content of a single-record file."""
    boundary_df = splits_df.where("fault IS NULL AND seam IS NOT NULL")
    content = col("seam")
    if layout.has_header:
        boundary_df = boundary_df.where("records_before > 0")
        content = concat("header", "seam")
    # Prepend an empty line so a record's first character is not mistaken for a byte-order mark.
    return boundary_df.select(
        concat(lit("\n"), content).cast("binary").alias("content"), "tags"
    )


def _join_split_metadata(
    rows: DataFrame, splits: MaterializedTable, condition: str
) -> list[DataFrame]:
    """Broadcast-join rows to splits matching ``condition``, preserving partitioning and order.

    If the split metadata exceeds the broadcast threshold, files are bucketed into multiple scans.
    """
    metadata_df = splits.frame.where(condition).select(
        *_SPLIT_KEYS, "tags", "enters_inside", "records", "places", "width"
    )
    num_buckets = (
        splits.metrics["size"]
        // max(settings.get_max_broadcast_bytes(rows.sparkSession), _MIB)
        + 1
    )
    bucket_filters = [
        pmod("file", lit(num_buckets)) == bucket for bucket in range(num_buckets)
    ]
    return [
        rows.where(in_bucket).join(broadcast(metadata_df.where(in_bucket)), _SPLIT_KEYS)
        for in_bucket in bucket_filters
    ]
