"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.session import new_output_dir
from kindred.sources.sinks import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; ``root`` is the smallest node it reaches.

    ``links`` has two columns of one sortable type, in any direction; repeated links, links to
    oneself and links with a null end change nothing. Each round moves links to the smallest
    neighbour, first of the greater neighbours and then of the smaller ones, until all links
    are stars around the smallest node. A star's centre is found by an aggregation that
    combines before the shuffle, so a node with very many links is no single task's work. Each
    round's links are written to the shared folder, from which a lost executor's work restarts.
    """
    spark = links.sparkSession
    out = new_output_dir(spark, "components")
    a, b = links.columns
    tidy = lambda df: df.where("node > root").distinct()
    edges = store(tidy(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))), f"{out}/0")
    state, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("_least"))
        large = tidy(both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("_least").alias("root")))
        smallest = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = large.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("_least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("_least").alias("root")))).alias("_e")).select("_e.*")
        turn += 1
        edges = store(tidy(small), f"{out}/{turn}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            roots = edges.select(F.col("root").alias("node"), "root").distinct()
            return edges.unionByName(roots)
        state = now
