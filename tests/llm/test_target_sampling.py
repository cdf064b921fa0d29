"""Importance resampling against a plain count over made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from chairside.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(low)
    runs = [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def plain_draw(docs, target):
    rows = [(i, *plain_runs(t)) for i, t in docs]
    own, wanted = sum((c for _, _, c in rows), Counter()), sum((plain_runs(t)[1] for t in target), Counter())
    s, t = own.total(), wanted.total()
    out = {}
    for i, words, found in rows:
        weight = sum(
            n * math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((own[b] + 1) * (t + 10_000)))) for b, n in found.items()
        )
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [words, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    order = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[: 5 * len(order) // 100]):
        out[i][4] = rank + 1
    return {i: tuple(v) for i, v in out.items()}


def test_runs_do_not_depend_on_stretches():
    text = ("Über-all the CATS, 7 cats & ñandús\tsat; " * 50).encode()
    whole = np.sort(np.concatenate([b for _, b in target_sampling.run_buckets(text)]))
    for stretch in (1, 7, 100):
        parts = list(target_sampling.run_buckets(text, stretch))
        assert sum(n for n, _ in parts) == len(WORD.findall(text.decode().lower()))
        assert np.array_equal(np.sort(np.concatenate([b for _, b in parts])), whole)


def test_sliced_sums_are_exact():
    rng = np.random.default_rng(3)
    counts = rng.integers(0, 5, (20, 130)) * rng.integers(0, 2000, (20, 130))
    gains = rng.integers(-9000, 9000, 130)
    assert np.array_equal(target_sampling.sliced_sums(counts, gains), counts @ gains)
    assert not target_sampling.sliced_sums(np.zeros((2, 130), int), gains).any()


def test_draw_matches_plain_count(spark):
    words = "alpha beta gamma delta Über 日本 x86 don't end".split()
    docs = [(i, " ".join(words[(i * k + k) % len(words)] for k in range(i % 60))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, " \n ,;"), (903, "gamma delta " * 40_000)]
    target = ["alpha beta gamma", None, "beta, gamma"]
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in target_sampling.draw_like_target(frame, wanted).collect()}
    assert got == plain_draw(docs, target)
    assert sum(r[4] is not None for r in got.values()) > 3


def test_repeated_rows_ties_and_empty_tables(spark):
    text = "one two three four five " * 5
    frame = spark.createDataFrame([(i // 2, text) for i in range(80)] + [(None, text)], "doc_id long, text string")
    got = target_sampling.draw_like_target(frame, frame.limit(0)).collect()
    assert len(got) == 81 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert target_sampling.draw_like_target(frame.limit(0), frame).count() == 0
