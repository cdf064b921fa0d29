"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model adds up one weight per term. Some insults only become one next to another
term, such as the name of a group. A factorization machine also learns a short vector per
term; the product of two vectors is the weight of their pair, so pairs never seen together can
still be judged. Terms are the distinct words and word stems of a text, hashed to a fixed number of buckets.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns, per_text
from chairside.llm.terms import TermIds, adam, balanced_sample, words_and_stems, sigmoid
from chairside.session import shared_folder


@dataclass
class FactorizationMachine:
    """``bias``, and per hash bucket its weight and its vector; buckets without a known term have zeros."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each row of different buckets."""
        total = np.full(len(rows), self.bias)
        for i, at in enumerate(rows):
            v = self.factors[at]
            total[i] += self.weights[at].sum() + ((v.sum(0) ** 2).sum() - (v * v).sum()) / 2
        return sigmoid(total)


def descend(
    rows: list[np.ndarray], y: np.ndarray, terms: int, batches: list[np.ndarray], rate: float, weight_decay: float, factor_decay: float,
    rank: int = 4,
) -> dict[str, np.ndarray]:
    """Bias ``b``, weights ``w`` and factors ``v`` after one step per batch of ``rows``, which list numbers below ``terms``."""
    todo, rng = iter(batches), np.random.default_rng(0)

    def gradient(p: dict) -> dict:
        own = next(todo)
        error_of = np.full(len(own), float(p["b"][0]))
        filled = np.array([k for k, i in enumerate(own) if len(rows[i])], np.int64)
        found = {"w": weight_decay * p["w"], "v": factor_decay * p["v"]}
        if len(filled):
            sizes = np.array([len(rows[own[k]]) for k in filled])
            at, text = np.concatenate([rows[own[k]] for k in filled]), np.repeat(np.arange(len(filled)), sizes)
            first, v = np.cumsum(sizes) - sizes, p["v"][at]
            sums = np.add.reduceat(v, first)
            error_of[filled] += np.add.reduceat(p["w"][at], first) + ((sums**2).sum(1) - np.add.reduceat((v * v).sum(1), first)) / 2
        error = (sigmoid(error_of) - y[own]) / len(own)
        if len(filled):
            pull = error[filled][text]
            found["w"] += np.bincount(at, pull, terms)
            found["v"] += np.stack([np.bincount(at, c, terms) for c in (pull[:, None] * (sums[text] - v)).T], axis=1)
        return found | {"b": error.sum(keepdims=True)}

    start = {"b": np.zeros(1), "w": np.zeros(terms), "v": rng.normal(0, 0.02, (terms, rank))}
    return adam(start, gradient, len(batches), rate)


def differences(rows: list[np.ndarray], y: np.ndarray, terms: int) -> np.ndarray:
    """How much each term's share of texts differs between the labels, in standard deviations."""
    label = np.repeat(y, [len(r) for r in rows])
    hits = [np.bincount(np.concatenate(rows), label == k, terms) for k in (0, 1)]
    rates = [(h + 0.5) / ((y == k).sum() + 1) for k, h in enumerate(hits)]
    pooled = (hits[0] + hits[1] + 1) / (len(y) + 2)
    return np.abs(rates[1] - rates[0]) / np.sqrt(pooled * (1 - pooled) + 1e-9)


def fit(
    texts: Sequence[Collection[int]], labels: Sequence[int], buckets: int = 1 << 18, most_terms: int = 512, least_texts: int = 5,
) -> FactorizationMachine:
    """Fit on the distinct buckets of each text.

    A first, rough fit over all terms of at least ``least_texts`` texts shows which of them matter in pairs: their vectors
    grow long, also if each term alone is as frequent in both labels. The final model has those ``most_terms`` and
    as many whose own frequency differs most. Texts are lists of terms, so memory grows with what occurs in them.
    """
    y = np.asarray([int(x > 0) for x in labels], np.float64)
    bias, weights, factors = 0.0, np.zeros(buckets), np.zeros((buckets, 4))
    if len(set(y.tolist())) < 2:  # nothing to tell apart: the share of label 1 is the best score
        share = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        return FactorizationMachine(float(np.log(share / (1 - share))), weights, factors)
    rows = [np.sort(np.fromiter(t, np.int64, len(t))) for t in texts]
    common = np.flatnonzero(np.bincount(np.concatenate(rows), minlength=buckets) >= least_texts)

    def only(kept: np.ndarray) -> list[np.ndarray]:
        place = np.full(buckets, -1)
        place[kept] = np.arange(len(kept))
        return [x[x >= 0] for x in (place[r] for r in rows)]

    rng, few = np.random.default_rng(1), only(common)
    batches = [part for _ in range(6) for part in np.array_split(rng.permutation(len(rows)), len(rows) // 256 + 1)]
    rough = descend(few, y, len(common), batches, 0.02, 1e-4, 1e-3)
    lengths = (rough["v"] ** 2).sum(1)
    chosen = common[np.union1d(*[np.argsort(-x, kind="stable")[:most_terms] for x in (lengths, differences(few, y, len(common)))])]
    final = descend(only(chosen), y, len(chosen), [np.arange(len(rows))] * 300, 0.1, 1e-5, 1e-4)
    bias, weights[chosen], factors[chosen] = float(final["b"][0]), final["w"], final["v"]
    return FactorizationMachine(bias, weights, factors)


def with_terms(docs: DataFrame, text: str, buckets: int, keep) -> DataFrame:
    def start():
        ids = TermIds(buckets, words_and_stems)
        return per_text(lambda raw: (sorted(ids.of(raw)),))

    return add_columns(docs, text, {"terms": "array<int>"}, start, keep)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
    per_label: int = 6_000, buckets: int = 1 << 18,
) -> FactorizationMachine:
    """Fit on at most about ``per_label`` labelled documents of each class (the bounded sample).

    Rows without a label or id are not used; of a repeated id the largest label counts, and the smallest text.
    """
    known = labels.where(f"{label} is not null and {doc_id} is not null").groupBy(doc_id).agg(F.max(label).alias("label"))
    sample = balanced_sample(known, doc_id, "label", per_label)
    shared_folder(docs.sparkSession)
    chosen = docs.select(doc_id, text).join(F.broadcast(sample), doc_id)
    chosen = chosen.groupBy(doc_id, "label").agg(F.min(text).alias(text))  # an id may stand in any number of rows
    rows = with_terms(chosen, text, buckets, [doc_id, "label"]).toArrow().sort_by(doc_id)
    terms = rows["terms"].combine_chunks()
    texts = np.split(terms.flatten().to_numpy(), np.cumsum(terms.value_lengths().to_numpy())[:-1]) if len(rows) else []
    return fit(texts, rows["label"].to_pylist(), buckets)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text", buckets: int = 1 << 18, keep=None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up), from the whole text alone.

    ``buckets`` is that of the fit. NULL and empty texts get the score of a text without known terms; repeated rows get equal
    scores; columns named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        ids, machine = TermIds(buckets, words_and_stems), shared.value

        def one(raw: bytes) -> tuple:
            found = ids.of(raw)
            score = float(machine.score([np.sort(np.fromiter(found, np.int64, len(found)))])[0])
            return score, int(score >= 0.5)

        return per_text(one)

    return add_columns(docs, text, {"score": "double", "predicted": "int"}, start, keep)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    The fifth whose CRC-32 of the id is divisible by 5 is held out, so its scores show how well
    the model does on texts it has not seen.
    """
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, labels.where(~held_out))
    return score_toxicity(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")
