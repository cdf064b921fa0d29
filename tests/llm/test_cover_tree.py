"""Linked vectors against all pairs, over made-up vectors with families of near copies."""

import numpy as np

from chairside.llm import cover_tree

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def families(seed: int, n: int, size: int = 8) -> np.ndarray:
    """Chains of vectors in which each is near the one before, and some far ones."""
    rng = np.random.default_rng(seed)
    out = [rng.normal(size=size)]
    while len(out) < n:
        step = rng.normal(size=size)
        out.append(step if rng.random() < 0.2 else out[-1] + step * np.linalg.norm(out[-1]) * rng.choice([0.02, 0.08, 0.3]))
    return np.stack(out).astype(np.float32)


def all_pairs(rows):
    """Links and smallest reachable id per position, from every pair of rows."""
    def cosine(x, y):
        x, y = (np.asarray(v, float) for v in (x, y))
        return x @ y / (np.linalg.norm(x) * np.linalg.norm(y))

    fine = [v is not None and None not in v and len(v) > 0 and np.isfinite(v).all() and np.any(v) and k is not None for _, v, k, _ in rows]
    near = {
        i: {j for j in range(len(rows)) if i != j and fine[i] and fine[j] and rows[i][2] == rows[j][2]
            and len(rows[i][1]) == len(rows[j][1]) and cosine(rows[i][1], rows[j][1]) >= 0.98}
        for i in range(len(rows))
    }
    out = []
    for i in near:
        reached, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - reached
            reached |= new
            todo += new
        least = min(rows[j][0] for j in reached)
        out.append((rows[i][0], len(near[i]), least, rows[i][0] == least))
    return sorted(out)


def test_levels_cover_and_nest():
    points = cover_tree.unit(families(1, 400).astype(float))
    path = cover_tree.nested_centres(points)
    assert (path[:, 0] == 0).all() and (path[:, -1] == np.arange(400)).all()
    for level, radius in enumerate(cover_tree.RADII, 1):
        centres = np.unique(path[:, level])
        assert (path[centres, level:] == centres[:, None]).all()  # a centre stays one further down
        assert (np.linalg.norm(points - points[path[:, level]], axis=1) <= radius + 1e-7).all()
        for above in np.unique(path[:, level - 1]):
            own = points[np.unique(path[path[:, level - 1] == above, level])]
            apart = np.linalg.norm(own[:, None] - own, axis=2) + 9 * np.eye(len(own))
            assert apart.min() > radius - 1e-7


def test_links_match_all_pairs(spark):
    vectors = [v.tolist() for v in families(2, 300)]
    rows = [(i * 7 % 1000, v, i // 20 % 3, "x") for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[5], 0, "x") for i in range(40)]  # copies
    rows += [(3000, [2 * x for x in vectors[5]], 0, None), (3001, vectors[5], None, None), (3002, vectors[5][:4], 0, None)]
    rows += [(3003 + i, v, 0, None) for i, v in enumerate([None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8])]
    frame = spark.createDataFrame(rows, SCHEMA)
    for block_numbers in (1 << 20, 200):  # one block, and many
        got = sorted(tuple(r) for r in cover_tree.near_vectors(frame, block_numbers=block_numbers).collect())
        assert got == all_pairs(rows)


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    v = [1.0, 2.0, 3.0]
    rows = [(1, v, 0, None), (1, v, 0, None), (None, v, 0, None), (None, None, 0, None)]
    got = {tuple(r) for r in cover_tree.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True)}
    assert cover_tree.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
