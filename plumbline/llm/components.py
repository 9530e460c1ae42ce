"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.joins import lookup_join
from plumbline.runtime.scratch import IteratedTable


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `doc_id` to a `component_id`, given `(doc_id, other_id)` edges.

    The `component_id` is the component's minimum id, which has no output row of its own. Neighbours
    are aggregated to their minimum rather than collected into adjacency lists, and the number of
    iterations is logarithmic in the path length.
    """
    edge_table = IteratedTable()
    min_parent_table = IteratedTable()

    def join_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
        min_parents = edges.groupBy(F.col("child").alias(join_key)).agg(
            F.min("parent").alias("lowest")
        )
        return lookup_join(
            edges, min_parent_table.replace(min_parents), [join_key], "left"
        )

    def materialize_edges(pairs: DataFrame) -> DataFrame:
        return edge_table.replace(
            pairs.toDF("child", "parent").filter("child != parent").distinct()
        )

    edges = materialize_edges(
        input_edges.select(
            F.greatest("doc_id", "other_id"), F.least("doc_id", "other_id")
        )
    )
    while not _is_forest_of_stars(edges):
        large_star = join_min_parent(edges, "parent")
        edges = materialize_edges(
            large_star.select("child", F.coalesce("lowest", "parent"))
        )
        small_star = join_min_parent(edges, "child")
        edges = materialize_edges(
            small_star.select(F.explode(F.array("child", "parent")), "lowest")
        )
    return edges.toDF("doc_id", "component_id")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return not nodes.filter("is_child = 1 AND n > 1").count()
