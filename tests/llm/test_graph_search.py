import numpy as np

from chairside.llm.graph_search import distinct_vectors, nearest


def test_neighbours_reach_recall_and_skip_odd_vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(10, 16))[rng.integers(0, 10, 1500)] + 0.6 * rng.normal(size=(1500, 16))
    points[1400:1450] = points[7]  # copies
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id % 50 = 0"), shard_numbers=8_000).toPandas()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = 0
    for q, own in got.groupby("query_id"):
        cosine = unit @ unit[q]
        cosine[q] = -2
        assert q < 1500 and list(own["rank"]) == [1, 2, 3, 4, 5]
        np.testing.assert_allclose(own["score"], cosine[own["vec_id"]])
        hits += len(set(own["vec_id"]) & set(np.lexsort([np.arange(1500), -np.round(cosine, 12)])[:5]))
    assert got["query_id"].nunique() == 30 and hits >= 0.9 * 150
    assert nearest(vectors.limit(0), vectors).count() == 0


def test_repeated_queries_get_as_many_neighbours(spark):
    points = np.random.default_rng(4).normal(size=(60, 8))
    rows = [(i % 50, p.tolist()) for i, p in enumerate(points[np.r_[0:50, 0:10]])]
    vectors = spark.createDataFrame([*rows, *rows[:1] * 3], "vec_id long, embedding array<double>")
    got = nearest(vectors, vectors.where("vec_id % 10 = 0")).toPandas()
    plain = points[:50] / np.linalg.norm(points[:50], axis=1, keepdims=True)
    for q, own in got.sort_values("rank").groupby("query_id"):
        cosine = plain @ plain[q]
        cosine[q] = -2
        assert own["vec_id"].tolist() == np.argsort(-cosine)[:5].tolist()
    assert len(got) == 25


def test_copies_and_queries_come_in_bounded_pieces(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(400, 8))
    points[100:300] = points[7]  # half of all rows share one vector
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    kept = distinct_vectors(vectors.toDF("id", "v"), 6).toPandas()
    assert len(kept) == 200 and list(max(kept["ids"], key=len)) == [7, 100, 101, 102, 103, 104]
    whole, cut = (nearest(vectors, vectors.where("vec_id % 10 = 0"), block_queries=n).toPandas() for n in (8_192, 9))
    order = ["query_id", "rank"]
    assert whole.sort_values(order).to_numpy().tolist() == cut.sort_values(order).to_numpy().tolist()
    assert whole[whole["query_id"] == 100].sort_values("rank")["vec_id"].tolist() == [7, 101, 102, 103, 104]
