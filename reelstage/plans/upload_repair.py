"""Repair malformed CSV records in review uploads.

Only the review column is free text; the others are short and never contain commas. A malformed
record can therefore be parsed from both ends, treating everything between the IDs as its text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    lit,
    regexp_count,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from reelstage.functions import csv
from reelstage.functions.values import null_if_empty
from reelstage.operators.columns import with_column_no_pushdown
from reelstage.operators.joins import lookup_join
from reelstage.operators.ordered import as_of_join
from reelstage.plans.uploads import REVIEW_COLUMNS, review_field, parse_review_headers
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import materialize

_LAYOUT_COLUMNS = ["width", *(f"{name}_at" for name in REVIEW_COLUMNS)]
_NUMBER_PATTERN = r"\A *+[0-9.]*+ *+\z"
_AUTHOR_PATTERN = r"\A *+(?:guest|[0-9.]*+) *+\z"
_MULTI_WORD_PATTERN = r"[^ ,] ++[^ ,]"
# A space and a letter after a comma indicate a continuing sentence; no field starts that way.
_PROSE_PATTERN = r" ++\p{L}"


def repair_review_lines(lines: DataFrame) -> DataFrame:
    """Return one row per record, with its starting ``line_no``, ``line_count`` and ``repair`` type.

    ``repair`` is ``intact``, ``line_breaks``, ``quotes`` or ``commas``. Unparseable input is marked
    ``unrecovered`` and keeps its raw text in ``review_str``, so no line is lost. A record can span
    any number of lines and ends only where the next one starts.
    """
    classified_lines = materialize(_classify_lines(lines))
    intact_records = classified_lines.filter(col("kind") == "intact").select(
        "source_file",
        "line_no",
        lit(1).alias("line_count"),
        *REVIEW_COLUMNS,
        col("kind").alias("repair"),
    )
    return intact_records.unionByName(
        _parse_malformed_records(_merge_fragments(classified_lines))
    )


def review_csv_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the archived review uploads, repairing malformed ones."""
    return repair_review_lines(read_table(spark, data_dir, "review_csv_lines"))


def torn_review_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble and return all records from the uploads that split records across lines."""
    return repair_review_lines(read_table(spark, data_dir, "review_torn_lines"))


def _infer_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's layout from its header. Review text defaults to the first non-ID column."""
    non_id_mask = transform("names", lambda name: ~name.isin("cid", "id_review"))
    first_non_id_index = array_position(non_id_mask, True).cast("int") - 1
    text_index = when(col("review_str_at") >= 0, col("review_str_at")).otherwise(
        first_non_id_index
    )
    headers = parse_review_headers(lines).withColumns(
        {"width": size("names"), "review_str_at": text_index}
    )
    return headers.select("source_file", "header_line", *_LAYOUT_COLUMNS)


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Set each line's ``kind``: ``intact``, ``torn`` (record start) or ``piece`` (continuation)."""
    line = col("line_text")
    fields = col("fields")
    text_index = col("review_str_at")
    parsed_lines = (
        lookup_join(lines, _infer_layouts(lines), ["source_file"])
        .filter(col("line_no") > col("header_line"))
        .withColumn("fields", csv.split_backslash_fields(line))
        .withColumns(
            {name: review_field(fields, col(f"{name}_at")) for name in REVIEW_COLUMNS}
        )
    )

    text_continues = coalesce(get(fields, text_index + 1), lit("")).rlike(
        rf"\A{_PROSE_PATTERN}"
    )
    is_quoted = get(fields, text_index).startswith('"') & ~text_continues
    id_follows_text = (col("id_review_at") > text_index) & col("id_review").rlike(
        _NUMBER_PATTERN
    )
    # Extra fields are safe to ignore if the text clearly ends before them.
    extra_field_count = size(fields) - col("width")
    has_all_fields = (extra_field_count == 0) | (
        (extra_field_count > 0) & (is_quoted | id_follows_text)
    )
    # Without quotes, only the IDs distinguish a record from free text with the same comma count.
    has_valid_ids = when(
        is_quoted, ~concat_ws(",", "cid", "id_review").rlike(_MULTI_WORD_PATTERN)
    ).otherwise(
        concat_ws("", "cid").rlike(_AUTHOR_PATTERN)
        & concat_ws("", "id_review").rlike(_NUMBER_PATTERN)
    )
    is_complete = has_all_fields & has_valid_ids
    # Unquoted text in the last column may continue on the next line even if it looks complete.
    may_span_lines = (text_index == col("width") - 1) & ~is_quoted
    kind = (
        when(trim(line) == "", "piece")
        .when(is_complete, when(may_span_lines, "torn").otherwise("intact"))
        .when(_is_record_start(line, text_index), "torn")
        .otherwise("piece")
    )
    is_intact = col("kind") == "intact"
    return with_column_no_pushdown(parsed_lines, "kind", kind).select(
        "source_file",
        "line_no",
        "kind",
        *_LAYOUT_COLUMNS,
        when(~is_intact, line).alias("line_text"),
        *(when(is_intact, col(name)).alias(name) for name in REVIEW_COLUMNS),
    )


def _is_record_start(line: Column, text_index: Column) -> Column:
    """Check whether the fields before the text are numeric or the text field opens with a quote."""
    prefix = substring_index(line, '"', 1)
    quote_in_text_field = line.contains('"') & (
        regexp_count(prefix, lit(",")) == text_index
    )
    leading_ids = array_join(
        F.slice(split(line, ","), 1, greatest(text_index, lit(0))), ""
    )
    return (quote_in_text_field & prefix.rlike(r"(?:\A|,)\z")) | (
        (text_index > 0) & leading_ids.rlike(_NUMBER_PATTERN)
    )


def _merge_fragments(classified_lines: DataFrame) -> DataFrame:
    """Merge each ``torn`` line and its continuations into ``text``. Orphan lines stay separate."""
    # Include intact lines so that a continuation is never merged across an intact record.
    record_starts = classified_lines.filter(col("kind") != "piece").select(
        "source_file", "line_no", struct("line_no", "kind").alias("start")
    )
    fragments = classified_lines.filter(col("kind") != "intact").drop(*REVIEW_COLUMNS)
    fragments_with_start = as_of_join(
        fragments, record_starts, ["source_file"], "line_no", "start"
    )
    in_partial_record = col("start.kind") == "torn"
    first_line = when(in_partial_record, col("start.line_no")).otherwise(col("line_no"))
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    return (
        fragments_with_start.groupBy(
            "source_file", first_line.alias("first_line"), *_LAYOUT_COLUMNS
        )
        .agg(rtrim(array_join(sorted_lines, "\n"), lit("\n")).alias("text"))
        .filter(trim("text") != "")
    )


def _parse_malformed_records(records: DataFrame) -> DataFrame:
    """Parse malformed records by splitting on every comma and indexing fields from both ends.

    Quoted text ends at the record's last quote, even if trailing columns are missing.
    """
    text = col("text")
    parts = col("parts")
    text_index = col("review_str_at")
    extra_field_count = col("surplus")
    raw_review = col("middle")
    is_parseable = col("readable")
    has_closing_quote = text.rlike(rf'(?s)".*"(?:,(?!{_PROSE_PATTERN})[^"]*+)?\z')
    is_quoted = get(parts, text_index).startswith('"') & has_closing_quote
    trailing_field_count = regexp_count(substring_index(text, '"', -1), lit(","))
    field_count = when(is_quoted, text_index + 1 + trailing_field_count).otherwise(
        col("width")
    )

    def extract_id(name: str) -> Column:
        index = col(f"{name}_at")
        return null_if_empty(
            get(
                parts,
                when(index > text_index, index + extra_field_count).otherwise(index),
            )
        )

    can_extract_text = (extra_field_count >= 0) & (text_index >= 0)
    extracted_text = when(
        can_extract_text,
        array_join(F.slice(parts, text_index + 1, extra_field_count + 1), ","),
    )
    unquoted = replace(csv.strip_enclosing_quotes(raw_review), lit('""'), lit('"'))
    unescaped = when(
        raw_review.rlike(r'(?s)\A".*"\z'), csv.unescape_backslashes(unquoted)
    )
    repair_type = (
        when(~is_parseable, "unrecovered")
        .when(text.contains("\n"), "line_breaks")
        .when(~csv.is_valid_backslash_line(text), "quotes")
        .when(extra_field_count > 0, "commas")
        .otherwise("intact")
    )
    return (
        records.withColumn("parts", split(text, ","))
        .withColumn("surplus", size(parts) - field_count)
        .withColumns(
            {
                "cid": extract_id("cid"),
                "id_review": extract_id("id_review"),
                "middle": extracted_text,
            }
        )
        .withColumn(
            "readable",
            can_extract_text & coalesce("id_review", lit("")).rlike(_NUMBER_PATTERN),
        )
        .withColumn(
            "review_str",
            when(is_parseable, coalesce(unescaped, raw_review)).otherwise(text),
        )
        .select(
            "source_file",
            col("first_line").alias("line_no"),
            (regexp_count(text, lit("\n")) + 1).alias("line_count"),
            when(is_parseable, col("cid")).alias("cid"),
            when(is_parseable, col("id_review")).alias("id_review"),
            null_if_empty(col("review_str")).alias("review_str"),
            repair_type.alias("repair"),
        )
    )
