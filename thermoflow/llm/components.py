"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that has a link to another one.

    ``links`` has two long columns, ``a`` and ``b``, in any order and direction.
    A component is named after one of its nodes, not always the smallest.

    In each round every node takes over the neighbour with the smallest hash if
    that is below its own, and links are carried over to the nodes taken.  Hashes
    change by round, so any graph, long chains included, shrinks by a fixed share
    a round on average.  Every round's tables are checkpointed, which cuts the
    lineage and lets Spark split a node with very many links over tasks.
    """
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    turn = 0
    while not links.isEmpty():
        order = lambda name: F.struct(F.xxhash64(F.lit(turn), name).alias("place"), F.col(name).alias("id"))
        both = links.select("a", "b").union(links.select("b", "a"))
        taken = both.groupBy("a").agg(F.min(order("b")).alias("least"))
        taken = taken.where(F.col("least") < order("a")).select(F.col("a").alias("from"), F.col("least.id").alias("to")).checkpoint()
        follow = lambda rows, name: rows.join(taken, rows[name] == taken["from"], "left").withColumn(name, F.coalesce("to", name)).drop("from", "to")
        links = follow(follow(links, "a"), "b").where("a <> b")
        links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
        found = follow(found, "component").checkpoint()
        turn += 1
    return found
