"""Connected components of a graph that may be larger than any single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import stage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its smallest node.

    Each round points every node at its smallest neighbour if that is smaller, follows the
    pointers to their ends and merges the nodes that meet there, so the graph shrinks until no
    link is left. Only rows of (node, pointer) are shuffled, and each round's tables are stored,
    which lets adaptive execution split the rows of a node with very many links. Links with a
    null end are ignored; a link from a node to itself makes a component of that node.
    """
    left = stage(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                 .filter("a is not null and b is not null"), "links")
    roots = left.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = roots.withColumn("component", F.col("node"))
    while True:
        ends = left.filter("a <> b").select(
            F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                           F.col("a").alias("b")))).alias("e"))
        pointers = stage(ends.groupBy(F.col("e.a").alias("child"))
                         .agg(F.min("e.b").alias("parent")).filter("parent < child"), "pointers")
        if pointers.isEmpty():
            return roots
        pointers = _followed(pointers)
        roots = stage(_redirected(roots, "component", pointers), "roots")
        left = stage(_redirected(_redirected(left, "a", pointers), "b", pointers)
                     .filter("a <> b").distinct(), "links")


def _redirected(table: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """``table`` with the nodes in ``column`` replaced by what they point at."""
    return (table.join(pointers, table[column] == pointers["child"], "left")
            .withColumn(column, F.coalesce("parent", column)).drop("child", "parent"))


def _followed(pointers: DataFrame) -> DataFrame:
    """Pointers to the end of each chain, doubling the distance covered in each step."""
    while True:
        onward = pointers.select(F.col("child").alias("parent"), F.col("parent").alias("next"))
        step = stage(pointers.join(onward, "parent", "left")
                     .select("child", F.coalesce("next", "parent").alias("parent"),
                             F.col("next").isNotNull().alias("moved")), "pointers")
        pointers = step.select("child", "parent")
        if step.filter("moved").isEmpty():
            return pointers
