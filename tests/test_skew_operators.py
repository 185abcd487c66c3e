"""Tests for skew-handling operators: correctness against plain Python, and partition balance."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from reelstage import settings
from reelstage.analytics import products
from reelstage.operators import ordered
from reelstage.operators.graphs import connected_components
from reelstage.operators.joins import grid_join, lookup_join
from reelstage.operators.versions import get_latest_records
from reelstage.sources.datasets import read_table
from reelstage.sources.scratch import materialize
from tests.support import to_multiset, frame, physical_plan

RNG = random.Random(3)
# About half of the rows have key 0 and a tenth have a null key; many are exact duplicates.
ROWS = [
    (
        RNG.choice([0] * 5 + [None] + [RNG.randrange(60)] * 4),
        RNG.choice([None, *range(40)]),
    )
    for _ in range(900)
]
SCHEMA = "key int, value int"


@pytest.fixture(params=["small", "large"])
def session(request, spark, strained):
    return spark if request.param == "small" else strained


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_builtin_join(session, how):
    df = frame(session, ROWS, SCHEMA)
    lookup_df = frame(
        session,
        [(key, f"n{key}") for key in [None, *range(0, 60, 2)]],
        "key int, name string",
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_broadcasts_by_measured_size_not_compressed_size(spark):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_KEY, "10000")
    df = frame(session, ROWS, SCHEMA)
    for width, should_broadcast in ((10, True), (10_000, False)):
        lookup_df = frame(
            session, [(key, "x" * width) for key in range(5)], "key int, name string"
        )
        assert (
            "Broadcast"
            in physical_plan(lookup_join(df, materialize(lookup_df), ["key"]))
        ) is should_broadcast


def test_lookup_join_keeps_hot_key_distributed_across_partitions(strained):
    skewed_df = strained.range(0, 4000, numPartitions=8).select(
        when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    )
    joined_df = lookup_join(
        skewed_df, strained.range(4000).toDF("key"), ["key"], "inner"
    )
    assert largest_task_share(joined_df) < 0.2


def test_grid_join_matches_builtin_join(strained):
    left_df = materialize(frame(strained, ROWS[:150], SCHEMA))
    right_df = materialize(frame(strained, ROWS[150:300], "key int, other int"))
    join_condition = F.abs(col("value") - col("other")) < 5
    joined_df = grid_join(left_df, right_df, "key", join_condition).select(
        "key", "value", "other"
    )
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(right_df, "key").where(join_condition)
    )


def test_running_aggregates(session):
    rows = [(key, position, value) for position, (key, value) in enumerate(ROWS)]
    value_col = col("value")
    result = ordered.with_running_aggregates(
        frame(session, rows, "key int, place int, value int"),
        ["key"],
        ["place"],
        sum_before={"before": value_col},
        max_before={"most": value_col},
        sum_overall={"overall": value_col},
    )
    expected = []
    for key, position, row_value in rows:
        group = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in group if p < position]
        expected.append(
            (
                key,
                position,
                row_value,
                sum(preceding),
                max(preceding, default=None),
                sum(v for _, v in group),
            )
        )
    assert to_multiset(result) == to_multiset(expected)


def test_slicing_splits_group_of_identical_rows(strained):
    duplicates_df = materialize(
        strained.range(5000).select(lit(1).alias("key"), lit(1).alias("value"))
    )
    sliced_df = ordered._with_slices(duplicates_df, 5000, ["key"], ["value"])
    assert sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 5000 / 3
    numbered_df = ordered.with_running_aggregates(
        duplicates_df, ["key"], ["value"], sum_before={"number": lit(1)}
    )
    assert sorted(row.number for row in numbered_df.collect()) == list(range(5000))


def test_as_of_join(session):
    events = ROWS[:400]
    history = [(key, time, time) for key, time in ROWS[400:500]]
    result = ordered.as_of_join(
        frame(session, events, "key int, time int"),
        frame(session, history, "key int, time int, found int"),
        ["key"],
        "time",
        "found",
    )

    def find_latest_match(key, time):
        candidates = [
            t
            for k, t, _ in history
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates, default=None)

    assert to_multiset(result) == to_multiset(
        (key, time, find_latest_match(key, time)) for key, time in events
    )


def test_exact_quantiles(session):
    quantiles = {"median": Fraction(1, 2), "p95": Fraction(95, 100), "top": Fraction(1)}
    groups = defaultdict(list)
    for key, value in sorted(
        (row for row in ROWS if row[1] is not None), key=lambda row: row[1]
    ):
        groups[key].append(value)
    expected = [
        (
            key,
            len(values),
            sum(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for key, values in groups.items()
    ]
    result = ordered.exact_quantiles(
        frame(session, ROWS, SCHEMA), ["key"], "value", quantiles, total="total"
    )
    assert to_multiset(result) == to_multiset(expected)


def test_get_latest_records_ranks_nulls_lowest_and_compares_strings_by_code_point(
    spark,
):
    rows = [
        (1, 1, "\uffff"),
        (1, 1, "🎬"),
        (1, None, "🎬🎬"),
        (2, None, None),
        (2, None, None),
    ]
    latest_df = get_latest_records(
        frame(spark, rows, "key int, time int, text string"), ["key"], ["time", "text"]
    )
    assert to_multiset(latest_df) == to_multiset([(1, 1, "🎬"), (2, None, None)])


def test_connected_components_on_long_path_star_and_cycle(spark):
    nodes = [f"n{i:03}" for i in range(260)]
    RNG.shuffle(nodes)
    path = nodes[:100]
    star = nodes[100:250]
    cycle = nodes[250:]
    edges = [
        *zip(path, path[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    result = connected_components(frame(spark, edges * 2, "a string, b string"))
    components = (path, star, cycle)
    assert to_multiset(result) == to_multiset(
        (node, min(c)) for c in components for node in c if node != min(c)
    )


@pytest.mark.parametrize("data", ["archive", "awkward"])
def test_product_rank_matches_closed_form_pagerank(
    spark, strained, archive, awkward, data
):
    session, data_dir = (spark, archive) if data == "archive" else (strained, awkward)
    purchases = read_table(session, data_dir, "user_purchase").toPandas()
    sales = purchases[purchases.quantity > 0].dropna(
        subset=["invoice_number", "stock_code"]
    )
    incidence = (
        sales.groupby(["invoice_number", "stock_code"]).size().unstack(fill_value=0) > 0
    ) * 1.0
    weights = incidence.values.T @ incidence.values
    np.fill_diagonal(weights, 0)
    degrees = weights.sum(axis=0)
    transition_matrix = np.where(
        degrees > 0, weights / np.maximum(degrees, 1), 1 / len(weights)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(weights)) - 0.85 * transition_matrix,
        np.full(len(weights), 0.15 / len(weights)),
    )

    ranked = products.product_rank(session, data_dir).toPandas().set_index("stock_code")
    assert sorted(ranked.index) == sorted(incidence.columns)
    assert list(ranked.neighbours[incidence.columns]) == list((weights > 0).sum(axis=0))
    np.testing.assert_allclose(
        ranked.score[incidence.columns], expected_scores, rtol=1e-3
    )


def test_full_catalog_basket_is_not_exploded_into_pairs(spark):
    # This basket alone would produce five billion product pairs.
    num_products = 100_000
    stock_code_col = format_string("P%06d", "id")
    full_basket_df = spark.range(num_products).select(
        lit("all").alias("invoice_number"), stock_code_col.alias("stock_code")
    )
    small_basket_rows = [
        (f"i{i}", code) for i in range(4) for code in ("P000001", "P000002")
    ]
    purchases_df = full_basket_df.union(
        frame(spark, small_basket_rows, full_basket_df.schema)
    ).withColumn("quantity", lit(1))
    assert to_multiset(products.find_product_pairs(purchases_df)) == to_multiset(
        [("P000001", "P000002", 5, 5, 5, 1.0)]
    )
    rank_stats_df = products.compute_product_pagerank(purchases_df).agg(
        F.min("neighbours"), count("*"), F.sum("score")
    )
    assert tuple(rank_stats_df.first()) == (
        num_products - 1,
        num_products,
        pytest.approx(1.0),
    )
