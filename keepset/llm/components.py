"""Connected components of a document graph, using hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from keepset.plans.storage import checkpoint, checkpoint_with


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its root (the minimum id in its component) as ``parent``.

    In ``edges``, each ``parent`` must be smaller than its ``doc_id``. Each iteration hooks all
    parents of a document to the smallest one and then jumps to the grandparent, so long chains
    shrink geometrically. No iteration adds edges or collects a whole component. Both sides of each
    join are checkpointed, which lets Spark split the skewed partitions of high-degree parents.
    """
    edges, (n_updated,) = checkpoint_with(edges.select("doc_id", "parent"), "count(*)")
    while n_updated:
        min_parents = checkpoint(
            edges.groupBy("doc_id").agg(F.min("parent").alias("least"))
        )
        hooked = edges.join(min_parents, "doc_id").selectExpr(
            "if(parent = least, doc_id, parent) AS doc_id",
            "least AS parent",
            "parent != least AS moved",
        )
        jumped = hooked.join(
            min_parents.withColumnRenamed("doc_id", "parent"), "parent", "left"
        )
        grouped_edges = jumped.groupBy(
            "doc_id", coalesce("least", "parent").alias("parent")
        )
        edges, (n_updated,) = checkpoint_with(
            grouped_edges.agg(expr("bool_or(moved OR least IS NOT NULL) AS moved")),
            "count_if(moved)",
        )
    return edges.select("doc_id", "parent")
