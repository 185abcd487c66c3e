"""Iterative graph algorithms using joins and aggregations, materialized after each iteration."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from reelstage import settings
from reelstage.operators.joins import lookup_join, prepare_lookup_join
from reelstage.sources.scratch import measure, materialize, total_bytes

_MAX_ITERATIONS = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), return each ``node`` with its component's minimum as ``root``.

    Roots and isolated nodes are omitted. The two alternating steps follow Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the edge count never increases, and the
    number of iterations is logarithmic in path length. Neighbours are only aggregated to their
    minimum, so the edges of a high-degree node are never collected in one task.
    """
    node = col("node")
    link = col("link")
    parent = col("parent")

    def get_parents(links: DataFrame) -> DataFrame:
        return links.groupBy("node").agg(F.min("link").alias("parent"))

    def small_star(links: DataFrame) -> DataFrame:
        is_changed = link != parent
        return lookup_join(links, get_parents(links), ["node"]).select(
            when(is_changed, link).otherwise(node).alias("node"),
            parent.alias("link"),
            is_changed.alias("moved"),
        )

    def large_star(links: DataFrame) -> DataFrame:
        grandparents = get_parents(links).withColumnRenamed("node", "link")
        return lookup_join(links, grandparents, ["link"]).select(
            node,
            coalesce(parent, link).alias("link"),
            parent.isNotNull().alias("moved"),
        )

    pairs = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("link")
    )
    measured = measure(pairs.filter(node != link).distinct())
    steps = (large_star, small_star)
    unchanged_steps = 0
    for iteration in range(_MAX_ITERATIONS):
        if unchanged_steps == len(steps) or not measured.rows:
            return measured.frame.select(node, link.alias("root"))
        updated = steps[iteration % len(steps)](measured.frame.select(node, link))
        deduplicated = updated.groupBy("node", "link").agg(
            bool_or("moved").alias("moved")
        )
        measured = measure(deduplicated, moved=count_if("moved"))
        unchanged_steps = 0 if measured.metrics["moved"] else unchanged_steps + 1
    raise RuntimeError(f"The components did not settle in {_MAX_ITERATIONS} passes.")


def page_rank(memberships: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, within a relative ``tolerance``.

    ``memberships`` is a materialized table of distinct (``node``, ``group``) rows. An edge's weight
    is the number of groups its nodes share. Each iteration sums values per group and subtracts each
    member's own contribution, so the cost is linear in the rows and no node pairs are generated.

    With ``x = degree * z`` the scores are proportional to the solution of
    ``degree * z - damping * (weights @ z) = 1``. That system is symmetric, so conjugate gradients
    (the Chronopoulos-Gear variant, with one reduction per iteration) solve it in about half as many
    iterations as the power method. A residual of at most ``e`` everywhere bounds the relative
    error of every ``x`` by ``e``, and that of every score by ``2e / (1 - e)``.
    """
    degree = col("degree")
    residual = col("residual")
    received = col("received")
    z = col("z")
    direction = col("direction")
    matvec = col("image")
    scaled_residual = when(degree > 0, residual / degree).otherwise(0.0)
    # An isolated node is only reachable by teleportation.
    x = when(degree > 0, degree * z).otherwise(1.0)
    metric_exprs = {
        "worst": F.max(F.abs(residual)),
        "mass": F.sum(x),
        "gamma": F.sum(residual * scaled_residual),
        "edge_term": F.sum(received * scaled_residual),
    }
    neighbour_sum = received - col("groups") * scaled_residual

    peer_count = col("others")
    group_sizes = measure(
        memberships.groupBy("group").agg((count("*") - 1).alias("others")),
        widest=F.max(peer_count),
    )
    with_sizes = materialize(lookup_join(memberships, group_sizes.frame, ["group"]))
    degrees = with_sizes.groupBy("node").agg(
        F.sum(peer_count).alias("degree"), count("*").alias("groups")
    )
    nodes = measure(degrees, size=total_bytes(degrees))
    sum_by_group = _build_group_aggregator(
        with_sizes, nodes.metrics["size"], group_sizes.metrics["widest"] or 0
    )
    zero_columns = dict.fromkeys(["z", "direction", "image"], lit(0.0))
    state = nodes.frame.withColumns(
        {"residual": (degree > 0).cast("double"), **zero_columns}
    )
    prev_gamma = prev_alpha = None
    for _ in range(_MAX_ITERATIONS):
        group_totals = sum_by_group(
            state.select("node", scaled_residual.alias("value"))
        )
        state_aggs = (
            F.max(name).alias(name) for name in state.columns if name != "node"
        )
        by_node = state.unionByName(group_totals, allowMissingColumns=True).groupBy(
            "node"
        )
        summed = by_node.agg(*state_aggs, F.sum("total").alias("received"))
        measured = measure(summed.withColumn("received", neighbour_sum), **metric_exprs)
        metrics = measured.metrics
        if not measured.rows or metrics["worst"] <= tolerance / (2 + tolerance):
            return measured.frame.select(
                "node", (x / (metrics["mass"] or 1.0)).alias("score")
            )

        gamma = metrics["gamma"]
        delta = gamma - damping * metrics["edge_term"]
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - (beta * gamma / prev_alpha if prev_alpha else 0.0))
        prev_gamma, prev_alpha = gamma, alpha

        direction_update = {
            "direction": scaled_residual + beta * direction,
            "image": residual - damping * received + beta * matvec,
        }
        solution_update = {
            "z": z + alpha * direction,
            "residual": residual - alpha * matvec,
        }
        state = (
            measured.frame.withColumns(direction_update)
            .withColumns(solution_update)
            .drop("received")
        )
    raise RuntimeError(f"PageRank did not converge in {_MAX_ITERATIONS} passes.")


def _build_group_aggregator(
    memberships: DataFrame, node_bytes: int, max_peers: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that maps a ``value`` per node to the group ``total`` for each membership.

    Sizes and hot keys are resolved up front, so each iteration is one query with one write. Groups
    too large for one task use partial aggregation, and their totals are broadcast back to the rows.
    """
    max_task_rows = settings.get_max_task_rows(memberships.sparkSession)
    join_values = prepare_lookup_join(memberships, node_bytes, ["node"])
    is_large = col("others") >= max_task_rows

    def sum_by_group(node_values: DataFrame) -> DataFrame:
        joined = join_values(node_values)
        total = F.sum("value")
        group_total = total.over(Window.partitionBy("group")).alias("total")
        small_totals = joined.filter(~is_large).select("node", group_total)
        if max_peers < max_task_rows:
            return small_totals
        # Safe to broadcast: there is at most one total per ``max_task_rows`` rows.
        large_totals = broadcast(
            joined.filter(is_large).groupBy("group").agg(total.alias("total"))
        )
        return small_totals.union(
            memberships.filter(is_large)
            .join(large_totals, "group")
            .select("node", "total")
        )

    return sum_by_group
