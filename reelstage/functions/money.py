"""Column expressions for exact monetary amounts on purchase lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from reelstage import schemas


def line_amount() -> Column:
    """Multiply quantity by unit price: negative for a return, null if either is null."""
    return col("quantity") * col("unit_price")


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the money type used in reports, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(schemas.MONEY)


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls. An empty sum is 0."""
    return to_money(F.sum(amount))
