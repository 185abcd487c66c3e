"""Market basket analysis. A basket is the set of products sold on one invoice."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    get,
    lit,
    size,
    sort_array,
)

from reelstage import settings
from reelstage.analytics.inputs import get_basket_items
from reelstage.operators.baskets import (
    count_co_purchases,
    count_shared_largest_baskets,
    join_product_columns,
)
from reelstage.operators.graphs import page_rank
from reelstage.operators.joins import lookup_join
from reelstage.parallel import run_in_parallel
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import measure, materialize

# Up to this many of the largest baskets are tracked in a bitmask instead of expanded into pairs.
_NUM_LARGEST_BASKETS = 4


def find_product_pairs(purchases: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift.

    A qualifying pair still co-occurs after excluding any ``min_baskets - 1`` baskets, so candidate
    generation can skip that many of the largest baskets; they only contribute to the counts.
    """
    num_largest = min(min_baskets - 1, _NUM_LARGEST_BASKETS)
    counts = count_co_purchases(get_basket_items(purchases), num_largest, min_baskets)
    candidates = counts.pairs.filter(col("baskets") >= min_baskets - num_largest)
    overlap = col("baskets_both")
    lift = (
        overlap
        * float(counts.baskets)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return (
        join_product_columns(candidates, counts.products)
        .withColumn("baskets_both", col("baskets") + count_shared_largest_baskets())
        .filter(overlap >= min_baskets)
        .select(
            "product_a",
            "product_b",
            overlap,
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def product_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequently co-purchased product pairs and their lift."""
    return find_product_pairs(read_table(spark, data_dir, "user_purchase"))


def find_frequent_itemsets(
    purchases: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine frequent itemsets of two or more products using parallel FP-growth.

    Infrequent products are pruned before baskets are collected into arrays. At most the mean
    basket size divided by ``min_support`` products remain, which bounds the size of each array.
    """
    items = materialize(get_basket_items(purchases))
    num_baskets = items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * num_baskets))
    frequent = (
        items.groupBy("product").count().filter(col("count") >= min_count).drop("count")
    )
    # Building FP-trees costs far more than reading baskets, so spread the work across all tasks.
    num_partitions = settings.get_shuffle_partitions(purchases.sparkSession)
    baskets = measure(
        lookup_join(items, frequent, ["product"], "semi")
        .repartition(num_partitions, "basket")
        .groupBy("basket")
        .agg(collect_list("product").alias("items"))
        .filter(size("items") > 1)
        .drop("basket")
    )
    # Subtract 0.5 so floating-point error cannot raise the count threshold.
    support = min((min_count - 0.5) / max(baskets.rows, 1), 1.0)
    itemsets = (
        FPGrowth(minSupport=support, numPartitions=num_partitions)
        .fit(baskets.frame)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), ",").alias("products"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / max(num_baskets, 1)).alias("support"),
    )


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product sets of any size that are frequently bought together."""
    return find_frequent_itemsets(read_table(spark, data_dir, "user_purchase"))


def compute_product_pagerank(
    purchases: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's degree (``neighbours``) and PageRank, weighted by co-purchase count.

    Product pairs are generated once, to compute the degree. PageRank does not need them.
    """
    items = materialize(get_basket_items(purchases))
    memberships = items.select(
        col("product").alias("node"), col("basket").alias("group")
    )
    scores, degrees = run_in_parallel(
        purchases.sparkSession,
        lambda: page_rank(memberships, damping, tolerance),
        lambda: materialize(_count_neighbours(items)),
    )
    ranked = scores.join(degrees, "node")
    return ranked.select(col("node").alias("stock_code"), "neighbours", "score")


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's centrality in the co-purchase graph."""
    return compute_product_pagerank(read_table(spark, data_dir, "user_purchase"))


def _count_neighbours(items: DataFrame) -> DataFrame:
    counts = count_co_purchases(items, _NUM_LARGEST_BASKETS)
    pair_endpoints = (
        join_product_columns(counts.pairs, counts.products)
        .filter(count_shared_largest_baskets() == 0)
        .select(
            explode(array("product_a", "product_b")).alias("node"),
            lit(1).alias("links"),
        )
    )
    return (
        _count_links_in_largest_baskets(counts.products)
        .unionByName(pair_endpoints)
        .groupBy("node")
        .agg(F.sum("links").alias("neighbours"))
    )


def _count_links_in_largest_baskets(products: DataFrame) -> DataFrame:
    """Compute each product's degree (``links``) within the largest baskets.

    Products with the same bitmask have the same degree, and there are only 16 possible bitmasks.
    """
    mask_counts = dict(products.groupBy("bits").count().collect())
    degree_by_mask = [
        sum(
            count - (other == mask)
            for other, count in mask_counts.items()
            if mask & other
        )
        for mask in range(2**_NUM_LARGEST_BASKETS)
    ]
    degree = get(lit(degree_by_mask), col("bits").cast("int"))
    return products.select(col("product").alias("node"), degree.alias("links"))
