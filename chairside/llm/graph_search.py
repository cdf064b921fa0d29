"""Approximate nearest neighbours by cosine, with a pruned directed graph per shard.

Different vectors are dealt by hash into shards of bounded size. In each shard every vector is linked
to a few others: a greedy search over the graph so far proposes neighbours, and pruning keeps
an edge only if no kept neighbour is much closer to the candidate (by the factor ``alpha``) than
the vector itself, which leaves short edges in all directions and some long ones. A query
is answered by a beam search in every shard; the best answers of all shards are merged.

All searches of a shard advance together, one numpy step per hop.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chairside.llm.vectors import has_direction
from chairside.session import shared_folder


@dataclass
class Settings:
    """Edges per vector, beam width while building and searching, and the pruning factor."""

    degree: int = 32
    build_beam: int = 64
    search_beam: int = 96
    alpha: float = 1.2


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids (-1: none) and squared distances of the ``beam`` best vectors found per query, nearest first."""
    n = len(queries)
    ids = np.full((n, beam), -1, np.int64)
    far = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    ids[:, 0], far[:, 0], done[:, 0] = start, ((queries - vectors[start]) ** 2).sum(1), False
    while len(rows := np.flatnonzero(~done.all(1))):
        at = (~done[rows]).argmax(1)
        done[rows, at] = True
        near = edges[ids[rows, at]]
        new = near >= 0
        distance = 2 - 2 * np.einsum("qd,qkd->qk", queries[rows], vectors[near])
        new &= ~(near[:, :, None] == ids[rows][:, None, :]).any(2)
        distance[~new] = np.inf
        all_ids, all_far = np.hstack([ids[rows], near]), np.hstack([far[rows], distance])
        all_done = np.hstack([done[rows], ~new])
        best = np.argsort(all_far, 1, kind="stable")[:, :beam]
        ids[rows], far[rows], done[rows] = (np.take_along_axis(x, best, 1) for x in (all_ids, all_far, all_done))
    return np.where(np.isfinite(far), ids, -1), far


def robust_prune(vectors: np.ndarray, own: np.ndarray, ids: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each of ``own`` out of its candidate row in ``ids``."""
    bad = (ids < 0) | (ids == own[:, None])
    distance = 2 - 2 * np.einsum("qd,qkd->qk", vectors[own], vectors[ids])
    distance[bad] = np.inf
    kept = np.full((len(own), degree), -1, np.int64)
    every = np.arange(len(own))
    for k in range(degree):
        pick = distance.argmin(1)
        live = np.isfinite(distance[every, pick])
        if not live.any():
            break
        chosen = ids[every, pick]
        kept[live, k] = chosen[live]
        between = 2 - 2 * np.einsum("qd,qkd->qk", vectors[chosen], vectors[ids])
        distance[alpha * between <= distance] = np.inf
        distance[every, pick] = np.inf
    return kept


def build_graph(vectors: np.ndarray, s: Settings, batch: int = 512) -> tuple[np.ndarray, int]:
    """Edges (row per vector, -1: none) and the vector to start from, for unit vectors."""
    n, rng = len(vectors), np.random.default_rng(5)
    start = int((vectors @ vectors.mean(0)).argmax())
    edges = np.full((n, s.degree), -1, np.int64)
    order = rng.permutation(n)
    order = np.concatenate([[start], order[order != start]])
    at = 1
    while at < n:
        own = order[at : at + min(batch, max(1, at))]
        found, _ = beam_search(vectors, edges, vectors[own], start, s.build_beam)
        edges[own] = robust_prune(vectors, own, np.hstack([found, np.tile(own[:8], (len(own), 1))]), s.degree, s.alpha)
        back = pd.DataFrame({"to": edges[own].ravel(), "from": np.repeat(own, s.degree)}).query("to >= 0")
        back["k"] = back.groupby("to").cumcount()
        for _, part in back.groupby(back["k"] // s.degree):
            to = np.unique(part["to"])
            extra = np.full((len(to), s.degree), -1, np.int64)
            extra[np.searchsorted(to, part["to"]), part["k"] % s.degree] = part["from"]
            edges[to] = robust_prune(vectors, to, np.hstack([edges[to], extra]), s.degree, s.alpha)
        at += len(own)
    return edges, start


def distinct_vectors(base: DataFrame, most_ids: int) -> DataFrame:
    """(a, b, v, ids): each different vector of ``base`` with its hashes and its ``most_ids`` smallest ids.

    Ids are cut before they are brought together, so a vector shared by many rows stays small.
    """
    hashed = base.withColumn("a", F.xxhash64("v")).withColumn("b", F.xxhash64(F.lit(1), "v"))
    place = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    ids = hashed.select("a", "b", "id").distinct().withColumn("n", place).where(F.col("n") <= most_ids)
    ids = ids.groupBy("a", "b").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return hashed.groupBy("a", "b").agg(F.first("v").alias("v")).join(ids, ["a", "b"])


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_numbers: int = 1 << 20, settings: Settings | None = None,
    vec_id: str = "vec_id", vector: str = "embedding", block_queries: int = 8_192,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found per query, itself excluded.

    ``score`` is the cosine in double precision; ties go to the smaller id. Vectors that are NULL, zero
    or hold NULL or non-finite components take no part; those of different lengths are searched apart. Rows that repeat
    a query id are one query, and no neighbour is named twice. A shard holds about ``shard_numbers`` vector components.
    Equal vectors share one node of the graph, which holds their k + 1 smallest ids: no answer needs more.
    Each shard's graph is built once and stored; about ``block_queries`` queries at a time are held against it.
    """
    s = settings or Settings()
    shared_folder(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        v = F.col(vector).cast("array<double>")
        return rows.where(F.col(vec_id).isNotNull() & has_direction(v)).select(F.col(vec_id).cast("long").alias("id"), v.alias("v"))

    def unit(exact: np.ndarray) -> np.ndarray:
        return (exact / np.linalg.norm(exact, axis=1, keepdims=True)).astype(np.float32)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["a", "b"], ignore_index=True)
        edges, start = build_graph(unit(np.stack(rows["v"].to_list())), s)
        return rows[["shard", "size", "v", "ids"]].assign(node=np.arange(len(rows)), edges=list(edges), start=start)

    def search(nodes: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if not len(nodes) or not len(wanted):
            return out[0]
        nodes = nodes.sort_values("node")
        exact, edges = np.stack(nodes["v"].to_list()), np.stack(nodes["edges"].to_list())
        ids, near, start = nodes["ids"].to_list(), unit(exact), int(nodes["start"].iloc[0])
        for i in range(0, len(wanted), 512):
            part = wanted.iloc[i : i + 512]
            q = np.stack(part["v"].to_list())
            found, _ = beam_search(near, edges, unit(q), start, s.search_beam)
            for own, vec, at in zip(part["id"], q, found, strict=True):
                at = at[at >= 0]
                score = exact[at] @ vec / (np.linalg.norm(exact[at], axis=1) * np.linalg.norm(vec))
                members = [ids[n] for n in at]
                who = np.concatenate(members)
                score = np.repeat(score, [len(m) for m in members])[who != own]
                who = who[who != own]
                best = np.lexsort([who, -score])[:k]
                out.append(pd.DataFrame({"query_id": own, "vec_id": who[best], "score": score[best]}))
        return pd.concat(out[1:])

    different = distinct_vectors(usable(vectors), k + 1).checkpoint(eager=True)
    shards = (different.agg(F.sum(F.size("v"))).first()[0] or 0) // shard_numbers + 1
    dealt = different.withColumn("shard", F.pmod("a", F.lit(shards)).cast("int")).withColumn("size", F.size("v"))
    graphs = dealt.repartition(shards, "shard", "size").groupBy("shard", "size").applyInPandas(
        build, "shard int, size int, v array<double>, ids array<long>, node long, edges array<long>, start long",
    ).checkpoint(eager=True)
    asked = usable(queries).dropDuplicates(["id", "v"]).withColumn("size", F.size("v"))
    blocks = asked.count() // block_queries + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int"))
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    graphs = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sides = [x.groupBy("shard", "size", "block") for x in (graphs, asked)]
    found = sides[0].cogroup(sides[1]).applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one in ``source_dir``."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
