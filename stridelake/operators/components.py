"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the longest path, and the edge count never grows. Edges
are directed from the larger node (`node`) to the smaller one (`parent`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.joins import lookup_join
from stridelake.session import checkpoint_rows


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked `node` to the smallest node of its component, as `parent`.

    `links` must have two columns of the same type. A component's smallest node has no output row.
    """
    edges = checkpoint_rows(_collapse_batches(_orient_edges(links)).distinct())
    while not _is_forest_of_stars(edges):
        edges = checkpoint_rows(_small_star(_large_star(edges)))
    return edges


def _orient_edges(links: DataFrame) -> DataFrame:
    node_cols = links.columns
    edges = links.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("parent")
    )
    return edges.filter("node != parent")


def _collapse_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch to reduce the number of distributed iterations."""

    def run_union_find(batches):
        for batch in batches:
            parents = {}

            def find(node):
                while (parent := parents.get(node, node)) != node:
                    parents[node] = parents.get(parent, parent)
                    node = parents[node]
                return node

            for edge in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
                min_root, max_root = sorted(map(find, edge))
                if min_root != max_root:
                    parents[max_root] = min_root
            nodes = list(parents)
            yield batch.from_pydict(
                {"node": nodes, "parent": [*map(find, nodes)]}, batch.schema
            )

    return (
        edges.hint("rebalance")
        .sortWithinPartitions("parent")
        .mapInArrow(run_union_find, edges.schema)
    )


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that parent."""
    joined = lookup_join(edges, _find_min_parents(edges), ["node"])
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, parents)")
    per_node = endpoints.groupBy("member").agg(
        F.expr("sum(parents) > 0 AND count(*) > 1 AS tangled")
    )
    return per_node.filter("tangled").isEmpty()
