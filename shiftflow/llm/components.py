"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftflow.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id, as (``node``, ``root``).

    ``links`` has two id columns; ids without a link are not in the result. Every round
    hangs each node's larger neighbours, then its smaller ones, under its smallest
    neighbour, until only stars are left: about log(diameter) rounds, each written to the
    shared folder. A node with very many links is one row per link, never one group in a task.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns[:2])
    edges = stage(links.where(a != b).select(F.greatest(a, b).alias("node"),
                                             F.least(a, b).alias("root")).distinct(), "links")
    before = _summary(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("near"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("near", "node").alias("root")).distinct())
        near = larger.groupBy("node").agg(F.min("root").alias("near"))
        moved = larger.join(near, "node")
        edges = stage(moved.select(F.inline(F.array(
            F.struct("node", F.col("near").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("near").alias("root")))))
            .where("node != root").distinct(), "links")
        after = _summary(edges)
        if after == before:
            return edges
        before = after


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
