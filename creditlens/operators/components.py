"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Each link ``a - b`` with the least node among ``a`` and its neighbours.

    The least nodes are written first. Spark then knows their size and joins them by broadcast
    or, where one node has very many links, splits these over tasks.
    """
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(materialize(least, "least"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of ``links`` (columns ``a``, ``b``): ``node``, ``component``.

    ``component`` is the least node reachable. Nodes without a link to another
    node are not returned. Alternates two star steps until nothing changes, which
    takes a number of rounds that grows with the logarithm of the longest chain; each
    round's links are written to the shared work folder.
    """
    state, before = links.where("a != b").select("a", "b"), None
    while True:
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Link every larger neighbour to the least one ...
        far = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # ... then every smaller neighbour, and the node itself.
        down = materialize(far.where("a > b").distinct(), "links")
        near = _with_least(down)
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            near.select("a", F.col("least").alias("b"))
        )
        state = materialize(near.where("a != b").distinct(), "links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
