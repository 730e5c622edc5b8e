"""Iterative graph algorithms over a DataFrame of distinct (`source`, `target`) edges.

Each algorithm checkpoints its state to shared storage, so losing an executor costs at most one step.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.joins import salted_join
from logweir.operators.ranking import top_k
from logweir.sources.scratch import stored, stored_with, temporary_folder

LINKS_PER_TASK = 2_000_000

_PAGE_RANK_ITERATIONS_PER_PASS = 8
_HOPS_PER_PASS = 4
_SHORTCUTS_PER_NODE = 2


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with its `out_links` and PageRank `score`.

    Scores sum to 1, and each has a relative error of at most `tolerance`. Dangling nodes distribute
    their score uniformly, which only scales the solution. This therefore solves
    `weight = 1 + damping * inflow` and normalises at the end, which can double the error.
    """
    with temporary_folder(links.sparkSession) as temp_dir:
        links, counts = stored_with(links, f"{temp_dir}/links", links=F.count("*"))
        nodes = stored(
            _compute_out_degrees(links).withColumn(
                "id", F.monotonically_increasing_id()
            ),
            f"{temp_dir}/nodes",
        )
        propagate = _make_page_rank_step(
            stored(
                _build_salted_edges(links, nodes, counts["links"]), f"{temp_dir}/flows"
            ),
            damping,
        )
        weights = nodes.select("id", "out_links", F.lit(1.0).alias("weight"))
        for pass_index in count():
            for _ in range(_PAGE_RANK_ITERATIONS_PER_PASS):
                weights = propagate(weights)
            weights, metrics = stored_with(
                weights,
                f"{temp_dir}/weights-{pass_index}",
                nodes=F.count("*"),
                total=F.sum("weight"),
                passed_on=F.sum(
                    F.when(F.col("out_links") > 0, F.col("weight") * damping)
                ),
                error=_error_bound(2 * counts["links"], damping),
            )
            if not metrics["nodes"] or metrics["error"] <= tolerance / (2 + tolerance):
                scores = weights.select(
                    "id", (F.col("weight") / metrics["total"]).alias("score")
                )
                return stored(nodes.join(scores, "id").drop("id"))
            # At the fixed point, weight lost equals weight added. Rescaling to match speeds up convergence.
            scale_factor = metrics["nodes"] / (metrics["total"] - metrics["passed_on"])
            weights = weights.withColumn("weight", F.col("weight") * scale_factor)


def shortest_path_depths(links: DataFrame, start: str) -> DataFrame:
    """Return each `node`, its `depth` from `start`, and `reached_from`, its smallest shortest-path predecessor.

    Both are null for unreachable nodes. Each pass relaxes the edges several times, settles the nodes whose depth is
    final, and prunes their edges. It also adds a few shortcut edges per node, doubling their length on each pass.
    Shortcuts represent real paths, so depths stay exact, and a long chain of pages takes O(log n) passes.
    """
    with temporary_folder(links.sparkSession) as temp_dir:
        links, counts = stored_with(links, f"{temp_dir}/links", links=F.count("*"))
        nodes = stored(
            _compute_out_degrees(links).withColumn(
                "id", F.monotonically_increasing_id()
            ),
            f"{temp_dir}/nodes",
        )
        edges = stored(
            _build_salted_edges(links, nodes, counts["links"]).withColumn(
                "hops", F.lit(1)
            ),
            f"{temp_dir}/moves",
        )
        unsettled, settled = (
            nodes.select(
                "id", "out_links", F.when(F.col("node") == start, 0).alias("depth")
            ),
            [],
        )
        for pass_index in count():
            for _ in range(_HOPS_PER_PASS):
                unsettled = _relax_edges(unsettled, edges)
            updated_depth = F.when(
                ~F.col("depth").eqNullSafe(F.col("previous")), F.col("depth")
            )
            unsettled, metrics = stored_with(
                unsettled, f"{temp_dir}/depths-{pass_index}", front=F.min(updated_depth)
            )
            if metrics["front"] is None:
                depths = nodes.join(
                    reduce(DataFrame.unionByName, settled, unsettled), "id"
                ).select("node", "depth")
                return stored(
                    _with_parents(
                        stored(depths, f"{temp_dir}/depths"), links, counts["links"]
                    )
                )
            is_settled = (F.col("depth") < metrics["front"]).eqNullSafe(True)
            settled.append(unsettled.filter(is_settled))
            unsettled = unsettled.filter(~is_settled)
            edges = stored(
                _add_shortcut_edges(edges, unsettled, 2**pass_index, counts["links"]),
                f"{temp_dir}/moves-{pass_index}",
            )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` and its `component`, labeled by an arbitrary member. Edge direction is ignored.

    Each pass merges every node into its minimum-hash neighbour, then repeats on the contracted graph
    (randomised contraction; Boegeholz, Brand and Todor, 2020). Each new hash seed removes a constant
    fraction of the nodes on average, so even a long chain needs only O(log n) passes. Each seed is used
    for two passes, which lets a high-degree node merge with all its neighbours.
    """
    with temporary_folder(links.sparkSession) as temp_dir:
        contractions = []
        for pass_index in count():
            links = links.filter(F.col("source") != F.col("target"))
            links, counts = stored_with(
                links, f"{temp_dir}/links-{pass_index}", links=F.count("*")
            )
            node_mapping = _get_min_hash_neighbour(links, seed=pass_index // 2)
            if not counts["links"]:
                break
            contractions.append((node_mapping, counts["links"]))
            for endpoint in ("source", "target"):
                links = _relabel(links, endpoint, node_mapping, counts["links"])
            endpoints = F.least(*links.columns).alias("source"), F.greatest(
                *links.columns
            ).alias("target")
            links = links.select(*endpoints).distinct()

        components = node_mapping
        for node_mapping, link_count in reversed(contractions):
            components = _relabel(node_mapping, "component", components, link_count)
        return stored(components)


def _compute_out_degrees(links: DataFrame) -> DataFrame:
    endpoints = links.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "node")
    )
    return endpoints.groupBy("node").agg(F.sum("is_source").alias("out_links"))


def _join_on_node(
    rows: DataFrame, node_attrs: DataFrame, join_key: str, link_count: int
) -> DataFrame:
    """Left join on `join_key`, with salting if the graph is large enough for high-degree nodes to cause skew."""
    if link_count <= LINKS_PER_TASK:
        return rows.join(node_attrs, join_key, "left")
    return salted_join(rows, node_attrs, [join_key], "left", LINKS_PER_TASK)


def _max_salt() -> Column:
    """Return a node's highest salt value. Salts start at 0 and spread a high-degree node's edges across tasks."""
    return F.floor(F.col("out_links") / LINKS_PER_TASK)


def _build_salted_edges(
    links: DataFrame, nodes: DataFrame, link_count: int
) -> DataFrame:
    """Return the edges keyed by source `id` and salt (`piece`).

    Each node also gets a sentinel row with a null `target_id`, which carries its state to the next iteration.
    """
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id")
    )
    with_target_ids = _join_on_node(
        links, targets, "target", link_count
    ).withColumnRenamed("source", "node")
    out_edges = _join_on_node(with_target_ids, nodes, "node", link_count)
    salted_edges = out_edges.select(
        "id",
        F.pmod(F.xxhash64("target_id"), _max_salt() + 1).alias("piece"),
        "target_id",
    )
    return salted_edges.unionByName(
        nodes.select("id", F.lit(0).alias("piece")), allowMissingColumns=True
    )


def _error_bound(max_nodes: int, damping: float) -> Column:
    """Return an upper bound on the relative error of any weight, based on the last iteration's changes.

    If no absolute change exceeds e, the relative error is at most e. If no relative change exceeds e,
    it is at most e times the mean number of hops the weight has propagated, which damping limits. The
    first bound suits small weights and the second suits hubs, so each gets half the error budget.
    """
    max_mean_hops = math.log((max_nodes + 1) / (1 - damping), 1 / damping) + 1 / (
        1 - damping
    )
    return 2 * F.max(
        F.abs(F.col("weight") - F.col("previous"))
        / (1 + F.col("previous") / max_mean_hops)
    )


def _make_page_rank_step(
    edges: DataFrame, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one PageRank iteration.

    It reads the weights only once, so chained iterations do not double the query plan.
    """
    is_sentinel = F.col("target_id").isNull()
    weight = F.col("weight")
    out_links = F.col("out_links")
    salts = F.explode(F.sequence(F.lit(0), _max_salt()))
    destination_id = F.coalesce("target_id", "id").alias("id")
    aggregations = [
        F.sum(F.when(is_sentinel, 1.0).otherwise(weight * damping / out_links)).alias(
            "weight"
        ),
        F.max(F.when(is_sentinel, weight)).alias("previous"),
        F.max(F.when(is_sentinel, out_links)).alias("out_links"),
    ]

    def propagate(weights: DataFrame) -> DataFrame:
        return (
            weights.withColumn("piece", salts)
            .join(edges, ["id", "piece"])
            .groupBy(destination_id)
            .agg(*aggregations)
        )

    return propagate


def _relax_edges(depths: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax each edge once and return every node's new `depth` and `previous` depth. Reads `depths` only once."""
    is_sentinel = F.col("target_id").isNull()
    candidates = depths.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), _max_salt()))
    ).join(edges, ["id", "piece"])
    return (
        candidates.filter(is_sentinel | F.col("depth").isNotNull())
        .groupBy(F.coalesce("target_id", "id").alias("id"))
        .agg(
            F.min(
                F.col("depth") + F.when(is_sentinel, 0).otherwise(F.col("hops"))
            ).alias("depth"),
            F.max(F.when(is_sentinel, F.col("depth"))).alias("previous"),
            F.max(F.when(is_sentinel, F.col("out_links"))).alias("out_links"),
        )
    )


def _add_shortcut_edges(
    edges: DataFrame, unsettled: DataFrame, max_hops: int, link_count: int
) -> DataFrame:
    """Add shortcuts that chain two edges of length `max_hops`, then keep only edges between unsettled nodes."""
    if max_hops < link_count:
        longest_edges = _sample_edges_per_node(
            edges.filter(F.col("hops") == max_hops).dropna()
        )
        edge_pairs = _join_on_node(
            longest_edges.toDF("id", "via"),
            longest_edges.toDF("via", "target_id"),
            "via",
            link_count,
        )
        shortcuts = _sample_edges_per_node(
            edge_pairs.filter(F.col("id") != F.col("target_id"))
        )
        edges = edges.unionByName(
            shortcuts.withColumns({"piece": F.lit(0), "hops": F.lit(2 * max_hops)})
        )
    for endpoint in (F.col("id"), F.coalesce("target_id", "id")):
        flags = unsettled.select(
            F.col("id").alias("end"), F.lit(True).alias("uncertain")
        )
        flagged = _join_on_node(
            edges.withColumn("end", endpoint), flags, "end", link_count
        )
        edges = flagged.filter("uncertain").select(edges.columns)
    return edges


def _sample_edges_per_node(edges: DataFrame) -> DataFrame:
    return top_k(
        edges, ["id"], [F.xxhash64("id", "target_id")], _SHORTCUTS_PER_NODE
    ).select("id", "target_id")


def _with_parents(depths: DataFrame, links: DataFrame, link_count: int) -> DataFrame:
    candidates = _join_on_node(
        links, depths.toDF("source", "depth"), "source", link_count
    ).dropna()
    min_depth_parent = F.min(F.struct("depth", "source")).source.alias("parent")
    parents = candidates.groupBy(F.col("target").alias("node")).agg(min_depth_parent)
    reached_from = F.when(F.col("depth") > 0, F.col("parent")).alias("reached_from")
    return depths.join(parents, "node", "left").select("node", "depth", reached_from)


def _get_min_hash_neighbour(links: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("order"), F.col(name).alias("id"))
        for name in links.columns
    ]
    candidates = links.select(
        F.explode(F.array(*links.columns)).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer").id.alias("component"))


def _relabel(
    rows: DataFrame, column: str, node_mapping: DataFrame, link_count: int
) -> DataFrame:
    joined = _join_on_node(
        rows, node_mapping.toDF(column, "_merged"), column, link_count
    )
    return joined.withColumn(column, F.coalesce("_merged", column)).select(
        *rows.columns
    )
