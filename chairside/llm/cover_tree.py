"""Link all vectors of a group whose cosine reaches a limit, by walking cover trees in pairs.

On the unit sphere a least cosine is a largest distance. A cover tree nests the vectors in levels of
halving radius: every vector lies within the level's radius of a centre, and centres lie further apart
than that. Two trees are walked down together. Where two centres are further apart than the
limit plus the distances to their farthest members, no pair below them can link, and both
branches are left. Whatever reaches the lowest level is compared exactly, so all links are found, and no others.

Groups are dealt into blocks of bounded size, each with a stored tree; every pair of blocks is one
unit of work. Equal vectors share one node. A unit returns how many links each vector has, and
only as many links as hold its vectors together, so a family of near copies never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.vectors import has_direction
from chairside.operators.identity import components_of_pairs
from chairside.session import shared_folder

#: Radius of each level below the root, which covers the whole sphere.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Added to distances before a branch is left, against rounding; and rows that are compared at once.
SLACK, ROWS = 1e-6, 512


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * (a @ b.T), 0)


def covering_centres(points: np.ndarray, radius: float, together: int = 256) -> np.ndarray:
    """Per unit vector a centre within ``radius``; centres are further apart than that, and the first vector is one."""
    centre, left = np.zeros(len(points), np.int64), np.arange(len(points))
    while len(left):
        some = left[:together]
        near = squared_distances(points[some], points[some]) <= radius**2
        free, chosen = np.ones(len(some), bool), []
        for i in range(len(some)):
            if free[i]:
                chosen.append(some[i])
                free &= ~near[i]
        close = squared_distances(points[left], points[chosen]) <= radius**2
        close[np.searchsorted(left, chosen), np.arange(len(chosen))] = True  # a centre covers itself in spite of rounding
        covered = close.any(1)
        centre[left[covered]] = np.asarray(chosen)[close[covered].argmax(1)]
        centre[chosen] = chosen
        left = left[~covered]
    return centre


def nested_centres(points: np.ndarray) -> np.ndarray:
    """Row per unit vector: its centre at each level, from the root down to itself."""
    path = np.zeros((len(points), len(RADII) + 2), np.int64)
    path[:, -1] = np.arange(len(points))
    for level, radius in enumerate(RADII, 1):
        above = path[:, level - 1]
        order = np.lexsort([path[:, -1] != above, above])  # members of a centre side by side, the centre first
        for members in np.split(order, np.flatnonzero(np.diff(above[order])) + 1):
            path[members, level] = members if len(members) == 1 else members[covering_centres(points[members], radius)]
    return path


class Tree:
    """The levels of one block: children of each centre, its number of members and the distance to the farthest."""

    def __init__(self, vectors: np.ndarray, path: np.ndarray):
        self.points, self.path = unit(vectors), path
        self.reach = np.zeros(path.shape[::-1])
        for level, centres in enumerate(path.T):
            away = np.linalg.norm(self.points - self.points[centres], axis=1)
            np.maximum.at(self.reach[level], centres, away)
        self.members = np.stack([np.bincount(centres, minlength=len(path)) for centres in path.T])
        self.children = [self.below(level) for level in range(path.shape[1] - 1)]

    def below(self, level: int) -> dict[int, np.ndarray]:
        pairs = np.unique(self.path[:, level : level + 2], axis=0)
        parts = np.split(pairs[:, 1], np.flatnonzero(np.diff(pairs[:, 0])) + 1)
        return dict(zip(np.unique(pairs[:, 0]).tolist(), parts, strict=True))


def linked_rows(a: Tree, b: Tree, least_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(members of a, members of b, matrix of which of them link); a pair within one tree comes once."""
    limit = np.sqrt(2 - 2 * least_cosine) + SLACK
    pairs = [(int(a.path[0, 0]), int(b.path[0, 0]))]
    last = len(a.children) - 1
    for level, (down_a, down_b) in enumerate(zip(a.children, b.children, strict=True)):
        found = []
        for x, y in pairs:
            every, others = down_a[x], down_b[y]
            for i in range(0, len(every), ROWS):
                own = every[i : i + ROWS]
                cosines = a.points[own] @ b.points[others].T
                if level == last:
                    near = cosines >= least_cosine
                else:
                    apart = a.reach[level + 1][own][:, None] + b.reach[level + 1][others] + limit
                    near = 2 - 2 * cosines <= apart**2
                if a is b and x == y:  # each pair once; a centre meets itself only while it has other members
                    itself = own[:, None] == others
                    alone = (a.members[level + 1][own] == 1)[:, None]
                    near &= (own[:, None] < others) | (itself & ~alone)
                if level == last:
                    yield own, others, near
                else:
                    at, to = np.nonzero(near)
                    found += zip(own[at].tolist(), others[to].tolist(), strict=True)
        pairs = found


def links_of_blocks(a: Tree, b: Tree, copies_a: np.ndarray, copies_b: np.ndarray, least_cosine: float):
    """(links of each vector of a, of b, positions of links that hold all linked vectors together).

    Positions count through a and then b; within one block they stay below its length and b's links are zero.
    """
    shift = 0 if a is b else len(a.points)
    links, group, joins = np.zeros(shift + len(b.points), np.int64), np.arange(shift + len(b.points)), []
    for own, others, near in linked_rows(a, b, least_cosine):
        links[own] += near @ copies_b[others]
        links[others + shift] += copies_a[own] @ near
        for i in np.flatnonzero(near.any(1)):
            here, there = int(own[i]), others[near[i]] + shift
            if (group[there] == group[here]).all():
                continue
            new, at = np.unique(group[there], return_index=True)
            for old, to in zip(new.tolist(), there[at].tolist(), strict=True):
                if old != group[here]:
                    joins.append((here, to))
                    group[group == old] = group[here]
    return links[: len(a.points)], links[len(a.points) :], joins


def link_vectors(nodes: DataFrame, least_cosine: float, block_numbers: int) -> DataFrame:
    """(node, other, links): links that hold the vectors together (``other`` set), and counts of all links (``links`` set).

    ``nodes`` has ``node``, ``label``, ``size``, ``v`` and ``copies``; only vectors of equal label and size are compared.
    """
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    same = ["label", "size"]
    count = nodes.groupBy(*same).agg(F.count(F.lit(1)).alias("n"))
    blocks = count.select(*same, F.ceil(F.col("n") * F.col("size") / block_numbers).cast("int").alias("blocks"))
    dealt = nodes.join(blocks, same).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        path = nested_centres(unit(np.stack(rows["v"].to_list())))
        return rows.assign(at=np.arange(len(rows)), path=list(path))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema) + ", at long, path array<long>"
    trees = dealt.repartition(tasks, *same, "block").groupBy(*same, "block").applyInPandas(grow, schema).checkpoint(eager=True)
    units = trees.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *same, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "at", "node", "v", "copies", "path",
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [part.sort_values("at") for _, part in rows.groupby("block")]
        if len(sides) == 1 and rows["i"].iloc[0] != rows["j"].iloc[0]:
            return pd.DataFrame({"node": [], "other": [], "links": []})  # the other block is empty
        grown = [Tree(np.stack(p["v"].to_list()), np.stack(p["path"].to_list())) for p in sides]
        copies = [p["copies"].to_numpy() for p in sides]
        first, second, joins = links_of_blocks(grown[0], grown[-1], copies[0], copies[-1], least_cosine)
        node, links = np.concatenate([p["node"].to_numpy() for p in sides]), np.concatenate([first, second])
        ends = node[np.array(joins, np.int64).reshape(-1, 2)]
        counts = pd.DataFrame({"node": node, "other": None, "links": links}).query("links > 0")
        return pd.concat([counts, pd.DataFrame({"node": ends[:, 0], "other": ends[:, 1], "links": None})]).astype("Int64")

    keys = [*same, "i", "j"]
    return units.repartition(tasks, *keys).groupBy(*keys).applyInPandas(link, "node long, other long, links long")


def near_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, block_numbers: int = 1 << 20,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Rows of equal ``label`` link if their cosine, in double precision, is at least ``least_cosine``. ``n_links``
    counts the other rows linked directly, repeated rows included; ``component_id`` is the smallest id reachable over
    links; the row that has it is ``kept``. A vector that is NULL, empty, zero or holds NULL or non-finite numbers links with
    nothing, nor does one without a label. A NULL id never names a component unless it stands alone.
    ``block_numbers`` is about how many numbers one block holds.
    """
    shared_folder(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.col("label").isNotNull() & has_direction(F.col("v"))
    hashed = rows.where(usable).select("*", F.xxhash64("v").alias("a"), F.xxhash64(F.lit(1), "v").alias("b"))
    same = ["label", "a", "b"]
    nodes = hashed.groupBy(*same).agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    nodes = nodes.withColumn("size", F.size("v")).withColumn("node", F.monotonically_increasing_id()).checkpoint(eager=True)
    found = link_vectors(nodes.select("node", "label", "size", "v", "copies"), least_cosine, block_numbers).checkpoint(eager=True)
    groups = components_of_pairs(found.where("other is not null"), "node", "other")
    counts = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.select(*same, "node", "copies", "first").join(counts, "node", "left").join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node")).checkpoint(eager=True)
    leaders = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    known = placed.join(leaders, "component").select(
        *same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id",
    )
    linked = hashed.select("vec_id", *same).join(known, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all vectors in ``source_dir`` that share a label."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
