"""Grouping records that belong together, as connected components of links between them.

Records are linked either by pairs or by a shared *key* (for patients: normalised name and
birth date, or cleaned phone and birth date). A key shared by any number of records is
first reduced to links from each record to the key's smallest one, so no pairs within a key
are ever produced.

Components are found with alternating star steps: every node points its larger
neighbours, then its smaller ones, at the smallest node it knows. Each pair of steps roughly
halves the longest path, so a chain of n links needs about log2(n) rounds. Minima are
partially aggregated before their shuffle, joins on a hot node can be split by AQE, and each
round's links are checkpointed to the shared folder, which keeps the plan short and survives
lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.session import shared_folder


def components_of_pairs(pairs: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node in ``pairs``; ``component`` is the smallest node reachable.

    Rows with a NULL end are ignored, self-links and repeats are harmless, an empty input
    gives an empty result.
    """
    shared_folder(pairs.sparkSession)
    a, b = F.col(left), F.col(right)
    nodes = pairs.where(a.isNotNull() & b.isNotNull())
    links = nodes.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint(eager=True)
    lone = links.where("high = low")
    links, state = links.where("high > low"), None
    while (now := _fingerprint(links)) != state:
        state = now
        links = _small_star(_large_star(links)).checkpoint(eager=True)
    stars = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component"))
    alone = lone.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of each node at the smallest of the node and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node").join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point the smaller neighbours of each node, and the node itself, at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and hash sum; links that no longer change have settled."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Per node of ``links`` (node, key) rows: ``component`` = smallest node id connected to it.

    Nodes with only NULL keys are components of their own.
    """
    rows = links.select(F.col(node).alias("a"), F.col(key).alias("key"))
    heads = rows.where("key is not null").groupBy("key").agg(F.min("a").alias("b"))
    pairs = rows.join(heads, "key", "left").select("a", F.coalesce("b", "a").alias("b"))
    return components_of_pairs(pairs).select(F.col("node").alias(node), "component")
