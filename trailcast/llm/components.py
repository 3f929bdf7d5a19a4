"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.llm.storage import materialize


def _hang_on_least(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    hung = links.join(least, "a")
    if keep_larger:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the least node that the links reach.

    ``links`` has two columns of one sortable type.  Each round replaces long
    chains by shorter ones; only minima and joins are used, so a node with very
    many links is no problem.  Nodes without links are absent.
    """
    links = links.toDF("a", "b").where("a <> b")
    # written out, as each round reads them several times
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both_ways = links.union(links.select("b", "a"))
        large = _hang_on_least(both_ways, keep_larger=True).where("a <> b").distinct()
        small = _hang_on_least(large, keep_larger=False).where("a <> b").distinct()
        links = materialize(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
