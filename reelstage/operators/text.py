"""Individual transformation steps from review text to a sentiment label.

Jobs that only need the label use :func:`reelstage.functions.text.positive_review`, which returns
the same result as chaining these steps, without building the token arrays.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    posexplode,
    size,
)

from reelstage.functions import text
from reelstage.functions.stop_words import ENGLISH_STOP_WORDS


def tokenize(
    df: DataFrame, source: str = "review_str", target: str = "review_words"
) -> DataFrame:
    """Tokenize a text column into a new array column of lowercase tokens."""
    return df.withColumn(target, text.tokens(col(source)))


def remove_stop_words(
    df: DataFrame,
    source: str = "review_words",
    target: str = "words_clean",
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Add a token array with stop words removed, preserving order and duplicates."""
    return df.withColumn(target, text.without_stop_words(col(source), stop_words))


def keyword_flag(
    df: DataFrame,
    source: str = "words_clean",
    target: str = "positive_review",
    keyword: str = text.KEYWORD,
) -> DataFrame:
    """Add a flag for whether a token array contains the keyword; null if the array is null."""
    return df.withColumn(target, array_contains(source, keyword))


def flag_to_int(df: DataFrame, flag: str = "positive_review") -> DataFrame:
    """Convert a boolean column to 1 for true and 0 for false or null."""
    return df.withColumn(flag, text.bool_to_int(col(flag)))


def explode_for_counting(df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode an array to count both item occurrences and the rows containing each item.

    Each row emits its distinct items, flagged ``once_per_row``, followed by all of its items. A
    single partial aggregation can then compute both counts, whereas a distinct count would shuffle
    every row's items.
    """
    other_cols = [name for name in df.columns if name != array_col]
    with_distinct = df.withColumn("_distinct", array_distinct(array_col)).withColumn(
        "_count", size("_distinct")
    )
    # Exploding a computed column by name would make Spark filter on a copy of its expression.
    explode_expr = posexplode(concat("_distinct", array_col)).alias(
        "_position", item_col
    )
    exploded = with_distinct.select(*other_cols, "_count", explode_expr)
    return exploded.select(
        *other_cols, item_col, (col("_position") < col("_count")).alias("once_per_row")
    )
