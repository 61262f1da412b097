"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starling.session import ensure_checkpoint_dir


def _with_least(sides: DataFrame) -> DataFrame:
    """Add ``least``: the smallest of a node and its neighbours in ``sides``."""
    least = sides.groupBy("node").agg(F.min("near").alias("near_least"))
    return sides.join(least, "node").withColumn("least", F.least("node", "near_least"))


def _links(node: str, near: str):
    return [F.col(node).alias("node"), F.col(near).alias("near")]


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node) for links ``a``, ``b``.

    Each pass replaces the links by ones to smaller nodes: first every larger
    neighbour of a node is linked to the node's smallest neighbour, then every
    smaller one. The number of links never grows, no node's neighbours are
    gathered in one place, and passes grow with the logarithm of a component's
    width. Every pass is checkpointed in the shared folder, so a lost executor
    costs one pass. A component's smallest node, and nodes without a link to
    another node, are not returned.
    """
    ensure_checkpoint_dir(links.sparkSession)
    down = (links.filter("a <> b")
            .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
            .distinct().checkpoint())
    state = None
    while True:
        both = _with_least(down.union(down.select(*_links("near", "node"))))
        larger = both.filter("near > node").select(*_links("near", "least")).distinct()
        smaller = _with_least(larger)
        down = (smaller.select(*_links("near", "least")).union(smaller.select(*_links("node", "least")))
                .filter("node <> near").distinct().checkpoint())
        last, state = state, down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == last:
            return down.select("node", F.col("near").alias("component"))
