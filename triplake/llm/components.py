"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.common import let, stored


def scramble(node: Column) -> Column:
    """A one-to-one shuffle of 64-bit ids.

    Nodes are merged towards the smallest id next to them.  Scrambled ids make
    the chains of such merges short, also where ids follow a path in order.
    """
    for shift, bits in ((F.shiftleft, 13), (F.shiftrightunsigned, 7), (F.shiftleft, 17)) * 2:
        node = let(node, partial(_mix, shift, bits))
    return node


def _mix(shift: Callable[[Column, int], Column], bits: int, node: Column) -> Column:
    return node.bitwiseXOR(shift(node, bits))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the two-column table of 64-bit ids.

    Two nodes have the same root exactly if a path joins them; the root is an
    opaque id.  Each round renames every node to the smallest node among its
    neighbours and itself.  The edge between a node and its new name becomes an
    edge between two new names, so no connection is lost while the graph shrinks.
    Every round is stored in the shared checkpoint folder.  Null ids and loops
    make no edges.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = stored(edges.select(scramble(F.col("a")).alias("a"), scramble(F.col("b")).alias("b")))
    names: DataFrame | None = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("name")).select(F.col("a").alias("old"), "name"))
        if names is None:
            names = step.select(F.col("old").alias("node"), F.col("name").alias("root"))
        else:
            moved = names.join(step, names["root"] == step["old"], "left")
            names = stored(moved.select("node", F.coalesce("name", "root").alias("root")))
        renamed = edges.join(step, edges["a"] == step["old"]).select(F.col("name").alias("a"), "b")
        renamed = renamed.join(step, renamed["b"] == step["old"]).select("a", F.col("name").alias("b"))
        edges = stored(renamed.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return names
