"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capacity_planner.sources.tables import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))"), F.sum(F.col("node") % 65_537)).first())


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that isn't the smallest itself: `node`, `root`.

    edges: two columns of ids; direction, repeats and loops don't matter.  Each round
    hangs every node's larger neighbours, then every node with its smaller ones, from the
    smallest id it sees, until all hang from their component's smallest id.  Rounds are
    written to the shared folder, which also cuts the lineage, and nodes with many
    neighbours are only ever summed up by their minimum.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = materialize(
        edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links"
    )
    before, state = None, _state(now)
    while state[0] and state != before:
        both = now.union(now.select("root", "node")).toDF("node", "root")
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.where("node != root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = small.select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x"))
        now = materialize(small.select("x.*").where("node != root").distinct(), "links")
        before, state = state, _state(now)
    return now
