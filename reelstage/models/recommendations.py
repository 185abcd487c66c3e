"""Item-based product recommendations, smoothed by each customer's preference cluster.

A product is scored by how often it is co-purchased with the customer's past purchases. That signal
is sparse for most customers, so the product's share in the customer's cluster (the ``taste``
column) is added. Each best seller seeds a cluster from its co-purchased products. Every product is
then assigned to the cluster where its share is highest, and the clusters are refitted.

Customers are never scored against the whole catalogue: for a customer with ``n`` products, the top
ten are always among those products' co-purchase neighbours and the cluster's top ``n + 10``.

Throughout, ``product`` is an index into the sorted stock codes. Integers are much cheaper to
shuffle and group than the codes, and they break ties in the same order.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
)

from reelstage import settings
from reelstage.analytics.inputs import get_basket_items, get_dated_sales
from reelstage.functions.nulls import all_not_null
from reelstage.models.outcome import TEST_START, ModelResult
from reelstage.operators.baskets import count_co_purchases
from reelstage.operators.joins import lookup_join
from reelstage.operators.ordered import with_running_aggregates
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import MaterializedTable, measure, materialize

_NUM_CLUSTERS = 32
# Weight of global popularity in every cluster profile, so that each one ranks the whole catalogue.
_POPULARITY_WEIGHT = 0.2
# The popularity-only cluster, used as the baseline.
_POPULARITY_CLUSTER = 0
# A neighbour must account for at least this share of a product's co-purchases, whose total is
# smoothed by this pseudocount. This limits each product to at most 100 neighbours.
_LEAST_SHARE, _UNSEEN_PAIRS = 0.01, 50
# The largest baskets are catch-all invoices, which carry no co-purchase signal.
_CATCH_ALL_BASKETS = 4
# Bit flags for a customer-product pair: model candidate, baseline candidate, already purchased.
_FOR_MODEL, _FOR_POPULARITY, _OWNED = 1, 2, 4
_PURCHASE_KEYS = ["customer_id", "product"]


def recommend_products(
    purchases: DataFrame, test_start: date = TEST_START, top_k: int = 10
) -> ModelResult:
    """Recommend ``top_k`` unpurchased products to each customer who bought before ``test_start``.

    The hit rate is the fraction of customers who bought a recommended product in the test period,
    among those who bought any product eligible for recommendation in that period.
    """
    sales = get_dated_sales(purchases).filter(all_not_null("stock_code"))
    is_train = col("day") < test_start
    product_index = _index_stock_codes(sales.filter(is_train))
    indexed_sales = lookup_join(sales, product_index, ["stock_code"], "inner")
    # Co-locate each customer's rows so partial aggregation does most of the work before a shuffle.
    customer_products = materialize(
        indexed_sales.groupBy(*_PURCHASE_KEYS)
        .agg(bool_or(is_train).alias("owned"))
        .repartition("customer_id")
        .sortWithinPartitions("customer_id")
    )
    purchased = customer_products.filter("owned").drop("owned")
    items = get_basket_items(
        indexed_sales.filter(is_train).withColumn("stock_code", col("product"))
    )
    basket_products = collect_list("product").alias("products")
    baskets = materialize(
        items.repartition("basket").groupBy("basket").agg(basket_products)
    )
    profiles = _build_cluster_profiles(baskets, purchased)
    customers = materialize(_assign_customer_clusters(purchased, profiles))
    affinities = _compute_affinities(baskets, purchased)
    recommendations = materialize(
        _select_top_unpurchased_products(
            customers, profiles, affinities, purchased, top_k
        )
    )

    customer_ids = customers.select("customer_id")
    test_purchases = lookup_join(
        customer_products.filter(~col("owned")), customer_ids, ["customer_id"], "semi"
    )
    model_recommendations = lookup_join(
        recommendations.filter("is_model"), product_index, ["product"], "inner"
    )
    predictions = model_recommendations.select(
        "customer_id", "place", "stock_code", "score"
    )
    return ModelResult(predictions, _compute_hit_rates(recommendations, test_purchases))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer that they have not bought yet."""
    result = recommend_products(read_table(spark, data_dir, "user_purchase"))
    return result.reported("the recommendations")


def _index_stock_codes(sales: DataFrame) -> DataFrame:
    """Map each distinct ``stock_code`` to a zero-based ``product`` index in sort order."""
    codes = sales.select("stock_code").distinct().withColumn("catalogue", lit(0))
    indexed = with_running_aggregates(
        codes, ["catalogue"], ["stock_code"], sum_before={"product": lit(1)}
    )
    return materialize(indexed.select("stock_code", col("product").cast("int")))


def _build_cluster_profiles(baskets: DataFrame, purchased: DataFrame) -> DataFrame:
    """Return each product's per-cluster ``shares`` array, with global popularity at index 0."""
    buyer_counts_df = purchased.groupBy("product").agg(count("*").alias("buyers"))
    buyer_counts = measure(buyer_counts_df, total=F.sum("buyers"))
    best_sellers = [
        r.product
        for r in buyer_counts.frame.orderBy(desc("buyers"), "product").take(
            _NUM_CLUSTERS
        )
    ]
    popularity = col("buyers") / (buyer_counts.metrics["total"] or 1)

    def fit_profiles(assignments: DataFrame) -> DataFrame:
        cooccurrence = _compute_cluster_cooccurrence(baskets, assignments)
        shares = [
            col(name) * ((1 - _POPULARITY_WEIGHT) / total)
            + popularity * _POPULARITY_WEIGHT
            for name, total in cooccurrence.metrics.items()
            if total
        ]
        joined = buyer_counts.frame.join(cooccurrence.frame, "product", "left").fillna(
            0
        )
        return materialize(
            joined.select("product", array(popularity, *shares).alias("shares"))
        )

    seed_cluster = array_position(lit(best_sellers).cast("array<int>"), col("product"))
    initial_profiles = fit_profiles(
        buyer_counts.frame.select("product", seed_cluster.alias("taste"))
    )
    return fit_profiles(
        initial_profiles.select("product", _argmax(col("shares")).alias("taste"))
    )


def _argmax(values: Column) -> Column:
    return array_position(values, array_max(values)).cast("int") - 1


def _compute_cluster_cooccurrence(
    baskets: DataFrame, assignments: DataFrame
) -> MaterializedTable:
    """For each product, sum over its baskets the fraction of the other items in each cluster.

    Each basket is reduced to one count per cluster, so even large baskets generate no pairs. The
    metrics are totals over all products, in integer millionths so that sums are order-independent.
    ``assignments`` is broadcast as one byte per product to avoid shuffling the baskets.
    """
    cluster_cols = {f"with_{n}": n for n in range(1, _NUM_CLUSTERS + 1)}
    assignment_table = (
        assignments.select("product", col("taste").cast("byte"))
        .toArrow()
        .sort_by("product")
    )
    assignments_bc = baskets.sparkSession.sparkContext.broadcast(
        assignment_table["taste"].to_numpy()
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["products"].value_lengths().to_numpy()
            items = batch["products"].flatten().to_numpy()
            basket_ids = np.arange(len(sizes)).repeat(sizes)
            num_other_items = (sizes - 1.0).repeat(sizes)
            products, inverse = np.unique(items, return_inverse=True)
            item_clusters = assignments_bc.value[items]
            sums = {"product": products}
            for name, cluster in cluster_cols.items():
                is_member = item_clusters == cluster
                member_counts = np.bincount(basket_ids[is_member], minlength=len(sizes))
                scaled_shares = np.floor(
                    (member_counts[basket_ids] - is_member) * 1e6 / num_other_items
                )
                sums[name] = np.bincount(inverse, scaled_shares).astype(np.int64)
            yield pa.record_batch(sums)

    multi_item_baskets = baskets.select("products").filter(size("products") > 1)
    partial_sums = multi_item_baskets.mapInArrow(
        compute_partial_sums,
        ", ".join(["product int", *(f"{n} long" for n in cluster_cols)]),
    )
    cooccurrence = partial_sums.groupBy("product").agg(
        *(F.sum(name).alias(name) for name in cluster_cols)
    )
    return measure(cooccurrence, **{name: F.sum(name) for name in cluster_cols})


def _assign_customer_clusters(purchased: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each customer's product count and the cluster with the highest total lift."""
    lift_array = transform(
        "shares", lambda share: share / col("shares")[_POPULARITY_CLUSTER]
    )
    lifts = profiles.select("product", lift_array.alias("lifts"))
    # Sum integer millionths so that the total doesn't depend on aggregation order.
    lift_sums = [
        F.sum((get("lifts", i) * 1e6).cast("long")) for i in range(_NUM_CLUSTERS + 1)
    ]
    totals = (
        lookup_join(purchased, lifts, ["product"])
        .groupBy("customer_id")
        .agg(count("*").alias("owned_products"), array(*lift_sums).alias("lifts"))
    )
    cluster = _argmax(col("lifts"))
    return totals.select("customer_id", "owned_products", cluster.alias("taste"))


def _rank_products(profiles: DataFrame, chunk_size: int) -> DataFrame:
    """Rank each cluster's ``products`` by descending score, in chunks starting at rank ``first``."""
    scores = profiles.select("product", posexplode("shares").alias("taste", "score"))
    ranked = with_running_aggregates(
        scores.withColumn("worse", -col("score")),
        ["taste"],
        ["worse", "product"],
        sum_before={"rank": lit(1)},
    )
    chunk_start = (col("rank") - col("rank") % chunk_size).alias("first")
    sorted_products = sort_array(collect_list(struct("rank", "product")))
    return ranked.groupBy("taste", chunk_start).agg(
        sorted_products["product"].alias("products")
    )


def _compute_affinities(baskets: DataFrame, purchased: DataFrame) -> DataFrame:
    """Return the neighbours of each customer's products with co-purchase ``share`` in millionths."""
    items = baskets.select("basket", explode("products").alias("product"))
    pairs = materialize(count_co_purchases(items, _CATCH_ALL_BASKETS).pairs)
    product_a = col("product_a")
    product_b = col("product_b")
    both_directions = stack(lit(2), product_a, product_b, product_b, product_a).alias(
        "own", "product"
    )
    directed_pairs = pairs.select(both_directions, "baskets")
    totals = directed_pairs.groupBy("own").agg(
        (F.sum("baskets") + _UNSEEN_PAIRS).alias("total")
    )
    share = col("baskets") / col("total")
    neighbour = struct("product", (share * 1e6).cast("long").alias("share"))
    neighbours = (
        lookup_join(directed_pairs, totals, ["own"])
        .filter(share >= _LEAST_SHARE)
        .groupBy("own")
        .agg(collect_list(neighbour).alias("companions"))
    )
    customer_neighbours = lookup_join(
        purchased.withColumnRenamed("product", "own"), neighbours, ["own"], "inner"
    )
    return customer_neighbours.select("customer_id", inline("companions"))


def _select_top_unpurchased_products(
    customers: DataFrame,
    profiles: DataFrame,
    affinities: DataFrame,
    purchased: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return each customer's top products for the model (``is_model``) and popularity baseline.

    All of a customer's candidates and purchases are aggregated in a single shuffle, leaving at most
    one row per product to score, regardless of how much the customer buys.
    """
    chunk_size = max(settings.get_max_task_rows(customers.sparkSession) // 100, 1)
    num_candidates = col("owned_products") + top_k
    customer_chunks = (
        customers.withColumn("is_model", explode(lit([True, False])))
        .withColumn(
            "taste", when(col("is_model"), col("taste")).otherwise(_POPULARITY_CLUSTER)
        )
        .withColumn(
            "first", explode(sequence(lit(0), num_candidates - 1, lit(chunk_size)))
        )
        .repartition("customer_id", "first")
    )
    role_flag = when(col("is_model"), _FOR_MODEL).otherwise(_FOR_POPULARITY)
    top_products = F.slice("products", 1, (num_candidates - col("first")).cast("int"))
    cluster_candidates = lookup_join(
        customer_chunks,
        _rank_products(profiles, chunk_size),
        ["taste", "first"],
        "inner",
    ).select(
        "customer_id", explode(top_products).alias("product"), role_flag.alias("roles")
    )
    candidates = (
        affinities.withColumn("roles", lit(_FOR_MODEL))
        .unionByName(cluster_candidates, allowMissingColumns=True)
        .unionByName(
            purchased.withColumn("roles", lit(_OWNED)), allowMissingColumns=True
        )
        .repartition("customer_id")
        .groupBy(*_PURCHASE_KEYS)
        .agg(bit_or("roles").alias("roles"), F.sum("share").alias("affinity"))
    )
    unpurchased = candidates.filter(col("roles") < _OWNED).join(
        customers.hint("shuffle_hash"), "customer_id"
    )
    affinity_score = coalesce("affinity", lit(0)) / 1e6 / col("owned_products")
    model_score = get("shares", col("taste")) + affinity_score
    popularity_score = get("shares", _POPULARITY_CLUSTER)
    scores = stack(lit(2), lit(True), model_score, lit(False), popularity_score)
    scored = (
        lookup_join(unpurchased, profiles, ["product"], "inner", costly_rows=True)
        .select(*_PURCHASE_KEYS, "roles", scores.alias("is_model", "score"))
        .filter(col("roles").bitwiseAND(role_flag) != 0)
    )
    rank_window = Window.partitionBy("customer_id", "is_model").orderBy(
        desc("score"), "product"
    )
    ranked = scored.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_k
    )
    return ranked.select(*_PURCHASE_KEYS, "is_model", "place", "score")


def _compute_hit_rates(
    recommendations: DataFrame, test_purchases: DataFrame
) -> dict[str, float | None]:
    hits = (
        test_purchases.join(recommendations, _PURCHASE_KEYS, "left")
        .groupBy("customer_id")
        .agg(
            F.max(when(col("is_model"), 1).otherwise(0)).alias("model"),
            F.max(when(~col("is_model"), 1).otherwise(0)).alias("popular"),
        )
    )
    rates = hits.agg(
        avg("model").alias("hit_rate"),
        avg("popular").alias("popularity_hit_rate"),
        count("*").alias("customers"),
    )
    return rates.first().asDict()
