"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entitylog.session import stored


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links`` (columns ``a`` and ``b``); the root is the least node it is connected with.

    Nodes may be of any type that can be ordered. In every round all nodes with the same root take the least root that any of
    them has among its neighbours, then the root of that root, so long chains need few rounds. Rounds go on until nothing changes,
    and each is stored in the shared checkpoint folder. All joins are sort-merge joins: names compress so well that a table of
    all nodes may look small enough to broadcast, and would then fill the driver's memory.
    """
    near = stored(links.union(links.select("b", "a")).distinct())
    roots = stored(near.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("root")))
    while True:
        heard = near.join(roots.hint("merge"), F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("heard"))
        # A neighbour's root counts for all nodes that share the root of the one that heard it.
        told = roots.join(heard.hint("merge"), F.col("node") == F.col("a")).groupBy(F.col("root").alias("old")).agg(F.min("heard").alias("told"))
        nearer = roots.withColumnRenamed("root", "old").join(told.hint("merge"), "old").select("node", "old", F.least("old", "told").alias("root"))
        ahead = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = stored(nearer.join(ahead.hint("merge"), "root").select("node", "old", F.least("root", "next").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("old <> root").isEmpty():
            return roots
