"""Product co-purchase counts from distinct (``basket``, ``product``) rows.

A catch-all invoice may contain the whole catalogue and generate more pairs than all others
combined. The largest baskets are therefore tracked in a per-product bitmask and never exploded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
)

from reelstage import settings
from reelstage.operators.joins import lookup_join
from reelstage.sources.scratch import measure, materialize


@dataclass(frozen=True)
class CoPurchases:
    """Basket counts for products and product pairs.

    ``products`` has each ``product``, its count of ``baskets``, and a bitmask ``bits`` of the
    largest baskets that contain it. ``pairs`` has ``product_a`` < ``product_b`` and the count of
    ``baskets`` containing both, excluding the largest. ``baskets`` is the total basket count.
    """

    products: DataFrame
    pairs: DataFrame
    baskets: int


def count_co_purchases(
    items: DataFrame, num_largest: int, min_baskets: int = 1
) -> CoPurchases:
    """Count the baskets shared by products that each appear in at least ``min_baskets``."""
    items = materialize(items)
    sizes = measure(items.groupBy("basket").agg(count("*").alias("size")))
    largest_ids = [
        row.basket
        for row in sizes.frame.orderBy(desc("size"), "basket").take(num_largest)
    ]
    product_counts = items.groupBy("product").agg(
        count("*").alias("baskets"),
        bit_or(member_bitmask(col("basket"), largest_ids)).alias("bits"),
    )
    products = materialize(product_counts.filter(col("baskets") >= min_baskets))

    candidate_items = items.filter(~col("basket").isin(largest_ids))
    if min_baskets > 1:
        candidate_items = lookup_join(
            candidate_items, products.select("product"), ["product"], "semi"
        )
    return CoPurchases(products, _count_pairs(candidate_items, sizes.frame), sizes.rows)


def member_bitmask(value: Column, members: list[str]) -> Column:
    """Return ``2**n`` if ``value`` equals ``members[n]``, else 0. Supports up to 63 members."""
    position = array_position(lit(members).cast("array<string>"), value).cast("int")
    masks = lit([0, *(2**n for n in range(len(members)))]).cast("array<bigint>")
    return get(masks, position)


def join_product_columns(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Join all ``products`` columns to each pair, as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        renamed = products.toDF(*(f"{name}_{side}" for name in products.columns))
        pairs = lookup_join(
            pairs, renamed, [f"product_{side}"], "inner", costly_rows=True
        )
    return pairs


def count_shared_largest_baskets() -> Column:
    """Count how many of the largest baskets contain both products of a pair."""
    return bit_count(col("bits_a").bitwiseAND(col("bits_b")))


def _count_pairs(items: DataFrame, sizes: DataFrame) -> DataFrame:
    """Count pairs with partial aggregation, so each task shuffles one row per distinct pair.

    Large baskets are split into blocks, and each pair of blocks forms its own group. This keeps
    the product pairs per group within the task row limit. A normal basket is one block and group.
    """
    block_size = max(int(settings.get_max_task_rows(items.sparkSession) ** 0.5), 1)
    large_baskets = sizes.filter(col("size") > block_size).select(
        "basket", ceil(col("size") / block_size).cast("int").alias("blocks")
    )
    block, other_block = col("own"), col("other")
    block_pairs = (
        lookup_join(items, large_baskets, ["basket"])
        .fillna(1, ["blocks"])
        .withColumn("own", pmod(F.hash("product"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy(
            "basket",
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )
        .agg(
            collect_list(when(block <= other_block, col("product"))).alias("lows"),
            collect_list(when(block > other_block, col("product"))).alias("highs"),
        )
    )
    later_products = F.slice("lows", col("position") + 2, size("lows"))
    paired_products = when(col("low") == col("high"), later_products).otherwise(
        col("highs")
    )
    return (
        block_pairs.select("*", posexplode("lows").alias("position", "one"))
        .select("one", explode(paired_products).alias("another"))
        .groupBy(
            least("one", "another").alias("product_a"),
            greatest("one", "another").alias("product_b"),
        )
        .agg(count("*").alias("baskets"))
    )
