"""Connected components of a link table, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditspark.llm.storage import stored


def _shuffled(node: str) -> Column:
    """A node's place in a random order that all passes share."""
    return F.struct(F.xxhash64(node).alias("place"), F.col(node).alias("node"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Each pass hooks every node to the first of itself and its neighbours in a
    random order and contracts the links to those parents, until no link is
    left.  The hooks of all passes, followed one after another, lead each node
    to its component.  As the order is random, long chains of links shrink by a
    constant factor in a few passes, also where their ids ascend; a star takes
    two.  No component meets in one task.  An empty link table gives no rows.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct(), "links")
    found = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(_shuffled("b")).alias("near"))
                       .select("node", F.least("near", _shuffled("node"))["node"].alias("parent")), "hooks")
        if found is None:
            found = hooks.select("node", F.col("parent").alias("component"))
        else:
            found = stored(found.join(hooks.withColumnRenamed("node", "component"), "component", "left")
                           .select("node", F.coalesce("parent", "component").alias("component")), "components")
        edges = stored(edges.join(hooks.toDF("a", "pa"), "a").join(hooks.toDF("b", "pb"), "b")
                       .select(F.col("pa").alias("a"), F.col("pb").alias("b")).where("a <> b").distinct(), "links")
    if found is None:
        return edges.toDF("node", "component")
    names = found.groupBy("component").agg(F.min("node").alias("name"))
    return stored(found.join(names, "component").select("node", F.col("name").alias("component")), "components")
