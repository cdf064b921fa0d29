"""Separate prose from junk without labelled data: noisy heuristics, weighed by how they agree.

Several cheap heuristics each vote *good*, *junk* or nothing on every document. Expectation
maximisation over how often each combination of votes occurs estimates how accurate every
heuristic is, and from that how likely each document is good (``posterior``). A linear scorer on
hashed features is then fitted to these posteriors; it smooths over single heuristics and
is what decides.
"""

from __future__ import annotations

import re
from zlib import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns, per_text
from chairside.llm.terms import TermIds, adam, balanced_sample, sigmoid
from chairside.session import shared_folder

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    b"the of and to in is was for on with as at by an be this that are from it or "
    b"der die das und in den von zu mit sich des auf ist im dem nicht ein eine als auch "
    b"le la les de des du et en un une que qui est pour dans par sur pas au "
    b"el los las del y que por con para una su al lo como se".split()
)
SYMBOLS = b"#*$%&|<>{}\\^~=_"
ABSTAIN, JUNK, GOOD = 0, 1, 2
HEURISTICS = 7
#: The first starts only where a run of letters does; from every letter of a very long run it would take quadratic time.
SHAPES = ((re.compile(r"(?<![^\W\d_])[^\W\d_]*[^\W\d_a-zà-ÿ][^\W\d_]+(?<![a-zà-ÿ])"), "XX"), (re.compile(r"[^\W\d_]+"), "x"), (re.compile(r"\d+"), "9"))


def measures(raw: bytes) -> tuple[float, ...]:
    """What the heuristics look at: symbols, capitals, repeated lines, distinct words, word length, stop words, compression."""
    words = raw.split()
    n = len(words) or 1
    lines = [x for x in raw.split(b"\n") if x.strip()]
    low = raw.lower().split()
    different = set(low)
    letters = len(raw) - raw.count(b" ") or 1
    capitals = letters - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ ")) if raw else 0
    return (
        (len(raw) - len(raw.translate(None, SYMBOLS))) / letters, capitals / letters,
        1 - len(set(lines)) / (len(lines) or 1), len(different) / n**0.8, letters / n,
        sum(map(STOP_WORDS.__contains__, low)) / n, len(raw) / len(compress(raw, 1)), float(n),
    )


def vote(value: float, junk_from: float, good_to: float) -> int:
    """GOOD up to ``good_to``, JUNK from ``junk_from`` on, in between no vote; limits may be reversed."""
    if junk_from < good_to:
        value, junk_from, good_to = -value, -junk_from, -good_to
    return JUNK if value >= junk_from else GOOD if value <= good_to else ABSTAIN


def votes(raw: bytes) -> tuple[int, ...]:
    """One vote per heuristic. Short texts get few votes, empty ones are junk to all."""
    symbols, capitals, repeats, distinct, length, stops, packed, n = measures(raw)
    if not raw.strip():
        return (JUNK,) * HEURISTICS
    return (
        vote(symbols, 0.08, 0.02),
        vote(capitals, 0.3, 0.12),
        vote(repeats, 0.3, 0.1) if raw.count(b"\n") > 2 else ABSTAIN,
        vote(distinct, 0.4, 0.9) if n >= 20 else ABSTAIN,
        vote(length, 14.0, 9.0),
        vote(stops, 0.02, 0.12) if n >= 20 else ABSTAIN,
        vote(packed, 4.5, 3.0) if n >= 20 else ABSTAIN,
    )


def estimate_accuracy(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of *good* per vote pattern, and each heuristic's vote rates given the truth.

    The result ``rates[h, v, t]`` is how often heuristic ``h``, if it votes, says ``v`` (0 junk, 1 good)
    when the truth is ``t``. Abstaining says nothing about a document. Starts from the weighed votes, so
    labels keep their meaning.
    """
    junk, good = (patterns == JUNK).sum(1), (patterns == GOOD).sum(1)
    posterior = (good + 0.7) / (good + 4 * junk + 1)  # one junk vote outweighs several good ones
    one_hot = np.stack([patterns == v for v in (JUNK, GOOD)], 2).astype(float)
    rates = np.zeros((patterns.shape[1], 2, 2))
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior], 1) * counts[:, None]
        rates = np.einsum("phv,pt->hvt", one_hot, weight) + 0.5
        rates /= rates.sum(1, keepdims=True)
        prior = (weight.sum(0) + 1) / (weight.sum() + 2)
        fit = np.einsum("phv,hvt->pt", one_hot, np.log(rates)) + np.log(prior)
        now = sigmoid(fit[:, 1] - fit[:, 0])
        if np.abs(now - posterior).max() < 1e-6:
            break
        posterior = now
    return posterior, rates


def shapes(chunk: str) -> list[str]:
    """The chunk's outline: runs of capitals, letters and digits shortened, everything else as it is."""
    for pattern, short in SHAPES:
        chunk = pattern.sub(short, chunk)
    return [chunk[:12]]


def bins(raw: bytes) -> list[str]:
    """The measures as coarse steps, so that the linear scorer can learn any curve."""
    return [f"{i}:{min(20, int(20 * m)) if i < 4 or i == 5 else min(30, int(m))}" for i, m in enumerate(measures(raw)[:HEURISTICS])]


class Features:
    """Hashed features of a text: how common each word shape is, and the binned measures."""

    def __init__(self, buckets: int):
        self.buckets, self.shape_ids, self.bin_ids = buckets, TermIds(buckets, shapes), TermIds(buckets, lambda t: [t])

    def __call__(self, raw: bytes) -> np.ndarray:
        x = np.zeros(self.buckets, np.float32)
        chunks = raw.split()
        if len(self.shape_ids) > 500_000:
            self.shape_ids.clear()
        found = [b for own in map(self.shape_ids.__getitem__, chunks) for b in own]
        x += np.sqrt(np.bincount(found, minlength=self.buckets) / (len(found) or 1)) if found else 0
        for name in bins(raw):
            x[self.bin_ids[name.encode()][0]] += 1
        return x


def fit_scorer(x: np.ndarray, posterior: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic scorer for soft labels."""

    def gradient(p: dict) -> dict:
        error = (sigmoid(x @ p["w"].astype(np.float32) + p["b"]) - posterior).astype(np.float32) / len(x)
        return {"w": x.T @ error + 1e-4 * p["w"], "b": error.sum(keepdims=True)}

    p = adam({"w": np.zeros(x.shape[1]), "b": np.zeros(1)}, gradient, steps, 0.1)
    return p["w"].astype(np.float32), float(p["b"][0])


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", per_class: int = 4_000, buckets: int = 1024):
    """Scorer learned from ``docs`` alone. None for an empty table.

    Vote patterns are counted over all documents; the scorer is fitted on at most about
    ``per_class`` documents that look good and as many that look like junk.
    """
    shared_folder(docs.sparkSession)

    def start():
        return per_text(lambda raw: (sum(v * 3**i for i, v in enumerate(votes(raw))),))

    voted = add_columns(docs, text, {"pattern": "int"}, start, [doc_id]).checkpoint(eager=True)
    counted = voted.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).orderBy("pattern").collect()
    if not counted:
        return None
    codes = np.array([r["pattern"] for r in counted])
    posterior, _ = estimate_accuracy(codes[:, None] // 3 ** np.arange(HEURISTICS) % 3, np.array([r["n"] for r in counted], float))
    chance = dict(zip(codes.tolist(), posterior.tolist(), strict=True))
    looks_good = F.col("pattern").isin([c for c, p in chance.items() if p >= 0.5])
    sample = balanced_sample(voted.withColumn("good", looks_good), doc_id, "good", per_class).select(doc_id, "pattern")

    def features():
        of = Features(buckets)
        return per_text(lambda raw: ((x := of(raw)).nonzero()[0], x[x != 0].astype(np.float64)))

    rows = add_columns(
        docs.select(doc_id, text).join(F.broadcast(sample), doc_id), text,
        {"at": "array<int>", "x": "array<double>"}, features, [doc_id, "pattern"],
    ).collect()
    rows.sort(key=lambda r: (r[doc_id], r["pattern"]))
    x = np.zeros((len(rows), buckets), np.float32)
    for i, r in enumerate(rows):
        x[i, r["at"]] = r["x"]
    return fit_scorer(x, np.array([chance[r["pattern"]] for r in rows]))


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep=None, buckets: int = 1024) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``kept`` (from 0.5 up), judged on the whole text.

    NULL, empty and blank texts get score 0. Repeated rows get equal scores. Columns named like
    an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, doc_id, text, buckets=buckets))

    def start():
        of, model = Features(buckets), shared.value

        def one(raw: bytes) -> tuple:
            score = float(sigmoid(of(raw) @ model[0] + model[1])) if raw.strip() else 0.0
            return score, score >= 0.5

        return per_text(one)

    return add_columns(docs, text, {"score": "double", "kept": "boolean"}, start, keep)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document in ``source_dir``."""
    return score_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=["doc_id"])
