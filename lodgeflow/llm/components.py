"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import work_dir


def _star(edges: DataFrame) -> DataFrame:
    """Point every node at the smallest node among itself and its neighbours."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("low"))
    return both.join(low, "src")


def connected_components(links: DataFrame) -> DataFrame:
    """`links(src, dst)` to `(node, component)`, where `component` is the smallest node reachable.

    Alternating star steps: larger neighbours are moved to a node's smallest
    neighbour, then smaller ones, until every component is a star around its
    smallest node. Minima are aggregated before the shuffle, so a node with
    very many links costs no more than its rows; every round is written to the
    checkpoint folder. Nodes without links, links to oneself and nulls give no row.
    """
    work_dir(links.sparkSession)
    pair = (F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    edges = links.where("src <> dst").select(*pair).distinct().checkpoint()
    state = None
    while True:
        # Large step: every larger neighbour of a node joins that node's smallest neighbour.
        large = (_star(edges).where("dst > src").select(F.col("low").alias("src"), "dst")
                 .where("src <> dst").distinct())
        # Small step: a node and its smaller neighbours join the smallest of them.
        down = large.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        low = down.groupBy("src").agg(F.min("dst").alias("low"))
        moved = down.join(low, "src")
        edges = (moved.select(F.col("low").alias("src"), F.col("dst"))
                 .union(moved.select(F.col("low").alias("src"), F.col("src").alias("dst")))
                 .where("src <> dst").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (edges.select(F.col("dst").alias("node"), F.col("src").alias("component"))
            .union(edges.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()))
