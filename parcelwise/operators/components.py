"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed


def _hooked(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Hang the neighbours of every node on the least node around it.

    With ``to_larger`` only neighbours greater than the node move, otherwise the node and
    its smaller neighbours do. Both keep components as they are and shorten paths.
    """
    if to_larger:
        edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    joined = edges.join(least, "src").withColumn("least", F.least("src", "least"))
    if to_larger:
        moved = joined.filter("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = joined.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
    return moved.filter("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node it can reach) of every node that has a link.

    ``edges`` has two comparable columns ``src`` and ``dst``; direction, repeats, nulls and
    loops don't matter. The two kinds of hooking alternate until nothing changes, which
    takes about as many turns as the logarithm of the longest path. Each turn is written
    to the checkpoint folder.
    """
    edges = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = checkpointed(edges.filter("src <> dst").distinct(), compact=True)
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        state = now
        edges = checkpointed(_hooked(_hooked(edges, to_larger=True), to_larger=False), compact=True)
