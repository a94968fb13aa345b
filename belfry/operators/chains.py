"""Resolve pointer chains of arbitrary depth, such as corrections or parent references.

`links` has the columns `node` and `successor`, with one row for each node that has a successor.
Traversal uses pointer jumping: each path is extended by the path that starts at its current end,
so the number of passes is logarithmic in the length of the longest chain.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit

from belfry.operators.joins import skew_safe_lookup, union_all
from belfry.scratch import materialize, materialize_with_metrics

# Each pass multiplies the path length by this factor and costs `HOPS_PER_PASS - 1` joins.
HOPS_PER_PASS = 6


@dataclass(frozen=True)
class ResolvedChains:
    """Result of resolving the chains in a link table.

    Attributes:
        ends: Each `node` with its terminal node (`end`) and the distance to it (`hops`).
        endless: Each `node` that is part of a cycle or leads into one.
    """

    ends: DataFrame
    endless: DataFrame


def resolve_chains(links: DataFrame, stride: int = HOPS_PER_PASS) -> ResolvedChains:
    """Follow each chain until it ends or a cycle is detected. Scans `links` multiple times."""
    paths = _init_walks(links).drop("least")
    unresolved, resolved_dfs, max_hops = paths, [], 1
    while True:
        max_hops *= stride
        is_resolved = col("hops") < max_hops
        extended, metrics = materialize_with_metrics(
            _extend_walks(unresolved, paths, stride - 1),
            "chains",
            unfinished=count_if(~is_resolved),
            barely_finished=count_if(col("hops") == max_hops - 1),
        )
        resolved_dfs.append(extended.filter(is_resolved))
        unresolved = extended.filter(~is_resolved)
        # Any longer acyclic chain would contain a node exactly `max_hops - 1` hops from its end.
        if not metrics["unfinished"] or not metrics["barely_finished"]:
            return ResolvedChains(union_all(resolved_dfs), unresolved.select("node"))
        paths = union_all([*resolved_dfs[:-1], extended])


def find_cycles(links: DataFrame, stride: int = HOPS_PER_PASS) -> DataFrame:
    """Identify the cycle each node reaches. `links` must contain only non-terminating chains.

    Returns `node`, `loop` (the smallest node in the cycle) and `on_loop` (whether the node is
    itself part of the cycle).
    """
    paths, metrics = materialize_with_metrics(
        _init_walks(links), "loops", nodes=count("node")
    )
    max_hops = 1
    while max_hops < metrics["nodes"]:
        paths = materialize(_extend_walks(paths, paths, stride - 1), "loops")
        max_hops *= stride
    # With hops >= node count, every path ends on its cycle, and paths starting there cover it all.
    cycle_nodes = paths.join(
        paths.select(col("end").alias("node")).distinct(), "node"
    ).select("node", col("least").alias("loop"))
    return (
        skew_safe_lookup(
            paths, cycle_nodes.withColumnRenamed("node", "end"), ["end"], "inner"
        )
        .join(cycle_nodes.select("node", lit(True).alias("on_loop")), "node", "left")
        .select("node", "loop", isnotnull("on_loop").alias("on_loop"))
    )


def compute_subtree_sums(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """Sum `measures` over each `node` of a forest and all of its descendants.

    `nodes` must be acyclic, with a `parent` column that is null for roots. Each pass propagates
    partial sums twice as far up as the last, which avoids enumerating ancestor-descendant pairs.
    """
    sums = nodes.select("node", "parent", *measures)
    while True:
        sums, metrics = materialize_with_metrics(
            sums, "subtrees", climbing=count("parent")
        )
        if not metrics["climbing"]:
            return sums.drop("parent")
        active = sums.filter(isnotnull("parent"))
        parents = active.select(
            col("node").alias("parent"), col("parent").alias("ancestor")
        )
        ancestors = active.join(parents, "parent").select(
            "node", col("ancestor").alias("parent")
        )
        propagated_sums = active.select(col("parent").alias("node"), *measures)
        sums = (
            union_all([sums.drop("parent"), propagated_sums])
            .groupBy("node")
            .agg(*(F.sum(measure).alias(measure) for measure in measures))
            .join(ancestors, "node", "left")
        )


def _init_walks(links: DataFrame) -> DataFrame:
    """Create one-hop paths that track their current `end` and smallest visited node (`least`)."""
    return links.selectExpr(
        "node", "successor as end", "1L as hops", "successor as least"
    )


def _extend_walks(unresolved: DataFrame, paths: DataFrame, num_joins: int) -> DataFrame:
    """Extend each unresolved path `num_joins` times by the path starting at its end, if any."""
    column_exprs = {
        "node": "node",
        "end": "coalesce(next_end, end)",
        "hops": "hops + coalesce(next_hops, 0)",
        "least": "least(least, next_least)",
    }
    columns = [f"{column_exprs[name]} as {name}" for name in paths.columns]
    next_paths = paths.toDF(*(f"next_{name}" for name in paths.columns))
    for _ in range(num_joins):
        unresolved = unresolved.join(
            next_paths, expr("end = next_node"), "left"
        ).selectExpr(*columns)
    return unresolved
