"""Parallel assembly of CSV records whose quoted fields span multiple lines.

Whether a line starts inside a quoted field depends on all preceding lines, so CSV readers process
multiline files in one task. However, a line applies one of only four transitions to the quote
state: keep, toggle, set to inside or set to outside. A block of lines composes to one of the same
four. Blocks are therefore summarized in parallel, and a prefix scan over each file's short list of
summaries gives the starting state of every block.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from reelstage.functions import csv
from reelstage.operators.joins import lookup_join
from reelstage.sources.scratch import materialize

BLOCK_LINES = 65_536
_BLOCK_KEYS = ["source_file", "block"]


@dataclass(frozen=True)
class Records:
    """Assembled CSV records and the parse status of each file.

    ``records`` has ``source_file``, ``record_no`` (0 for the header) and ``text``.
    ``files`` has one row per ``source_file``; its ``fault`` is null unless the quoting is
    malformed, in which case the file has no records.
    """

    records: DataFrame
    files: DataFrame


def assemble_records(lines: DataFrame) -> Records:
    """Assemble CSV records (quotes escaped by doubling), skipping empty lines between records.

    ``lines`` has ``source_file``, ``line_text`` and the position columns ``block`` and ``line_no``.
    A block is a run of consecutive lines that is small enough for one task.
    """
    scanned = materialize(_scan_blocks(lines))
    blocks = materialize(_propagate_block_states(scanned))
    files = blocks.groupBy("source_file").agg(F.max("fault").alias("fault"))

    valid_blocks = blocks.filter(col("fault").isNull()).select(
        *_BLOCK_KEYS, "enters", "records_before"
    )
    line_state = when(col("enters"), col("if_inside")).otherwise(col("if_outside"))
    record_lines = lookup_join(scanned, valid_blocks, _BLOCK_KEYS, "inner").select(
        *_BLOCK_KEYS,
        "line_no",
        "line_text",
        (col("records_before") + line_state["records"] - 1).alias("record_no"),
        (line_state["before"] | line_state["after"]).alias("is_piece"),
    )
    complete_lines = record_lines.filter(~col("is_piece") & (col("line_text") != ""))
    fragments = sort_array(collect_list(struct("block", "line_no", "line_text")))
    multiline_records = (
        record_lines.filter("is_piece")
        .groupBy("source_file", "record_no")
        .agg(array_join(fragments["line_text"], "\n").alias("text"))
    )
    single_line_records = complete_lines.select(
        "source_file", "record_no", col("line_text").alias("text")
    )
    return Records(single_line_records.unionByName(multiline_records), files)


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Compute each line's state for both possible block start states: outside and inside quotes."""
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    text = col("line_text")
    transitions = lines.withColumns(
        {
            "from_outside": csv.ends_inside_quotes(text, starts_inside=False),
            "from_inside": csv.ends_inside_quotes(text, starts_inside=True),
        }
    )
    with_states = with_previous_states(transitions, block_window)

    def build_line_state(starts_inside: Column) -> Column:
        ends_inside = when(starts_inside, col("from_inside")).otherwise(
            col("from_outside")
        )
        starts_record = ~starts_inside & (text != "")
        return struct(
            starts_inside.alias("before"),
            ends_inside.alias("after"),
            count_if(starts_record)
            .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("records"),
        )

    return with_states.select(
        *_BLOCK_KEYS,
        "line_no",
        "line_text",
        build_line_state(col("before_if_outside")).alias("if_outside"),
        build_line_state(col("before_if_inside")).alias("if_inside"),
    )


def _propagate_block_states(scanned: DataFrame) -> DataFrame:
    """Return each block's start state (``enters``), preceding record count and file ``fault``."""
    summaries = scanned.groupBy(*_BLOCK_KEYS).agg(
        *(
            summary
            for start in ("outside", "inside")
            for summary in (
                max_by(f"if_{start}.after", "line_no").alias(f"from_{start}"),
                F.max(f"if_{start}.records").alias(f"records_{start}"),
                bool_or(col(f"if_{start}.after").isNull()).alias(f"stray_{start}"),
            )
        )
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    whole_file = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    starts_inside = col("before_if_outside")

    def resolve(name: str) -> Column:
        return when(starts_inside, col(f"{name}_inside")).otherwise(
            col(f"{name}_outside")
        )

    parse_error = when(
        bool_or(resolve("stray")).over(whole_file), "text after a closing quote"
    ).when(last(resolve("from")).over(whole_file), "unclosed quote")
    return with_previous_states(summaries, file_window).select(
        *_BLOCK_KEYS,
        starts_inside.alias("enters"),
        coalesce(F.sum(resolve("records")).over(preceding), lit(0)).alias(
            "records_before"
        ),
        parse_error.alias("fault"),
    )


def with_previous_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote state before each transition, for both initial states.

    ``from_outside`` and ``from_inside`` hold each transition's end states. The state before a
    transition is the state after the last reset, inverted once for each toggle since then.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    # Malformed quoting rejects the whole file, so the default for a null end state is arbitrary.
    from_outside = coalesce("from_outside", lit(False))
    from_inside = coalesce("from_inside", lit(False))
    is_toggled = count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
    reset_state = when(from_outside == from_inside, from_outside != col("_flipped"))

    def previous_state(initial_state: bool) -> Column:
        return coalesce("_setting", lit(initial_state)) != col("_flipped")

    return (
        transitions.withColumn("_flipped", is_toggled)
        .withColumn("_setting", last(reset_state, ignorenulls=True).over(preceding))
        .withColumns(
            {
                "before_if_outside": previous_state(False),
                "before_if_inside": previous_state(True),
            }
        )
        .drop("_flipped", "_setting")
    )
