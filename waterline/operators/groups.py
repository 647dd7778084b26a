"""Groups of things that are linked, however indirectly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.session import saved


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: (node, label).

    ``links`` (node, hub) says which nodes meet where; nodes of one hub are linked, and
    no pairs of them are made. Each round, every node and the node it is labelled with
    take the smallest label found at their hubs, then every label is replaced by its own,
    so distances shrink by half or more and long chains need few rounds. Labels are
    written after each round. The rounds end when nothing changes.
    """
    links = saved(links.distinct(), "links")
    labels, before = links.select("node", F.col("node").alias("label")).distinct(), None
    while True:
        least = links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("least"))
        offers = links.join(least, "hub").groupBy("node").agg(F.min("least").alias("least")).join(labels, "node")
        taken = (offers.select("node", "least").unionByName(offers.select(F.col("label").alias("node"), "least"))
                 .groupBy("node").agg(F.min("least").alias("label")))
        further = taken.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        labels = saved(taken.join(further, "label").select("node", F.col("_next").alias("label")), "labels")
        state = labels.agg(F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return labels
        before = state
