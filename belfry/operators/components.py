"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from belfry.operators.chains import resolve_chains
from belfry.operators.joins import union_all
from belfry.scratch import materialize, materialize_with_metrics

# Minimum-neighbour trees are shallow, so a smaller stride avoids unnecessary joins.
_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (two columns) with the smallest node of their `component`.

    The smallest node of each component is omitted from the output.

    Each pass links every node to its smallest neighbour, if that neighbour is smaller, and
    contracts the resulting trees into their roots. Only edges between different trees are kept, so
    small components drop out immediately and the node count at least halves every two passes.
    """
    edges = edges.toDF("one", "other")
    labels = edges.selectExpr("one as node", "other as component").limit(0)
    while True:
        canonical_edges = edges.filter("one != other").selectExpr(
            "greatest(one, other) as one", "least(one, other) as other"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), "edges", edges=count("one")
        )
        if not metrics["edges"]:
            return labels
        links = edges.groupBy(col("one").alias("node")).agg(
            F.min("other").alias("successor")
        )
        trees = resolve_chains(materialize(links, "hooks"), _HOPS_PER_PASS).ends
        roots = trees.selectExpr("node", "end as component")
        labels = union_all([_replace_with_roots(labels, "component", roots), roots])
        edges = _replace_with_roots(
            _replace_with_roots(edges, "one", roots), "other", roots
        )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with the root of its tree."""
    joined = df.join(roots.toDF(column, "_root"), column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
