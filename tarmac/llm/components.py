"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarmac.llm.tables import stored


def _to_least(edges: DataFrame, near: str, far: str) -> DataFrame:
    """Link the far ends at each near end, and it, to the least node among them."""
    least = edges.groupBy(near).agg(F.min(far).alias("least")).select(
        near, F.least(near, "least").alias("least"))
    return edges.join(least, near)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is its least node.

    Links are rewired in turns: larger neighbours to the least neighbour, then
    smaller ones. Chains shorten by a constant factor each time until every
    node hangs on the least one of its component.
    """
    links = stored(links.select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
                   .where("child > parent").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        large = _to_least(both, "child", "parent").where("parent > child").select(
            F.col("parent").alias("child"), F.col("least").alias("parent"))
        small = _to_least(large, "child", "parent")
        written = Observation()
        links = stored(small.select(F.col("parent").alias("child"), F.col("least").alias("parent"))
                       .unionByName(small.select("child", F.col("least").alias("parent")))
                       .where("child > parent").distinct()
                       .observe(written, F.count("*").alias("links"),
                                F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)")).alias("hashes")), "links")
        now = written.get
        if now == before:
            nodes = links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
            return nodes.unionByName(links.select(F.col("parent").alias("node"),
                                                  F.col("parent").alias("component")).distinct())
        before = now
