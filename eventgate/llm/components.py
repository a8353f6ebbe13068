"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): the root is the least node of its component.

    Every round each node takes the least root among its neighbours and then its root's root, so that paths halve.
    A node with many neighbours is no bottleneck: minima are taken before the shuffle, and roots are joined as one
    row per node.  Rounds are written to the shared checkpoint folder.
    """
    both = materialize(edges.union(edges.select("b", "a")).where("a <> b").distinct(), "edges")
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        taken = roots.join(near, F.col("node") == F.col("a")) \
            .select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        taken = materialize(taken, "roots")
        above = taken.select(F.col("node").alias("up"), F.col("root").alias("up_root"))
        new = materialize(taken.join(above, F.col("root") == F.col("up"))
                          .select("node", "old", F.least("root", "up_root").alias("root")), "roots")
        if new.where("old <> root").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")
