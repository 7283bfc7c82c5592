"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Lowest node of the component of each node: columns ``node`` and ``root``.

    ``links`` has columns ``a`` and ``b``. Every pass gives a node the lowest
    root among its neighbours and then follows that root's own root, so chains
    shorten by half; passes end when no root changes. Each pass is stored, so
    a lost executor repeats one pass at most.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("root")), "roots")
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        met = roots.join(near, roots.node == near.a).select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        moved = stored(met.join(jump, "via", "left").select("node", "old", F.least("via", F.coalesce("far", "via")).alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.filter("old != root").isEmpty():
            return roots
