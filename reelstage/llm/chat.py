"""Build one chat training example per assistant turn, with all preceding turns as context.

A turn is formatted as ``<|im_start|>role<|im_sep|>text<|im_end|>``. In roles and texts, ``<|`` is
escaped as ``<\\|``, and an existing ``<\\|`` gets an extra backslash. This prevents special-token
injection and keeps the formatting lossless. All steps are Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from reelstage.llm.corpus import text_or_empty

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def expand_examples(
    turns: DataFrame, *, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Build an example per assistant turn in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``example`` (zero-based), ``text``, ``loss_start`` and ``loss_end`` (code
    point offsets of the reply, the only trainable span) and ``is_last``. With ``keep_unanswered``,
    a conversation that doesn't end with a reply gets an extra example containing all its turns and
    an empty loss span.

    Each conversation is aggregated once, into a row no larger than its last example. The total size
    of its examples is quadratic in the number of turns, so long conversations are split over tasks.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Empty input yields no examples, and other columns are ignored.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        escape(text_or_empty("role")).alias("role"),
        escape(text_or_empty("text")).alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )

    def build_target(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == "assistant"
        is_target = is_reply | (lit(keep_unanswered) & (index == size("turns") - 1))
        target = struct(
            (index + 1).alias("turns"),
            when(is_reply, length(turn["text"])).otherwise(0).alias("reply_chars"),
        )
        return when(is_target, target)

    def format_turn(turn: Column) -> Column:
        start, separator, end = map(lit, (TURN_START, ROLE_END, TURN_END))
        return concat(start, turn["role"], separator, turn["text"], end)

    formatted = conversations.select(
        "conv_id",
        transform("turns", format_turn).alias("written"),
        array_compact(transform("turns", build_target)).alias("targets"),
    )
    last_idx = size("targets") - 1
    chunk_starts = when(
        last_idx >= 0, sequence(lit(0), last_idx, lit(examples_per_task))
    )
    chunks = (
        formatted.withColumn("first", explode(chunk_starts))
        .withColumn("last", last_idx)
        .withColumn("targets", F.slice("targets", col("first") + 1, examples_per_task))
        .withColumn(
            "written", F.slice("written", 1, element_at("targets", -1)["turns"])
        )
        .repartition("conv_id", "first")
    )
    examples = chunks.select(
        "*", posexplode("targets").alias("place", "target")
    ).select(
        "conv_id",
        (col("first") + col("place")).alias("example"),
        array_join(F.slice("written", 1, col("target.turns")), "").alias("text"),
        "target.reply_chars",
        "last",
    )
    loss_end = length("text") - len(TURN_END)
    return examples.select(
        "conv_id",
        "example",
        "text",
        (loss_end - col("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("example") == col("last")).alias("is_last"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted example back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role, content = (split_part(turn, lit(ROLE_END), lit(part)) for part in (1, 2))
        return struct(
            unescape(substr(role, lit(len(TURN_START) + 1))).alias("role"),
            unescape(content).alias("text"),
        )

    turns = F.filter(split(text, rf"\Q{TURN_END}\E"), lambda turn: turn != "")
    return transform(turns, parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests of the turns and loss spans in ``examples``."""
    loss_start = col("loss_start")
    loss_text = unescape(substr("text", loss_start + 1, col("loss_end") - loss_start))
    parsed = examples.select(
        "conv_id",
        struct("example", loss_text.alias("text")).alias("reply"),
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        length("text").alias("chars"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max(when(col("turns").isNotNull(), size("turns")))
        .cast("long")
        .alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
