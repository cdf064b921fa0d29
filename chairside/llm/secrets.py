"""Find secrets in text: known key shapes, and values in a credential context that are hard to guess.

Three patterns find assigned keys, access key ids and long hexadecimal strings. Beyond them, a
value that follows a word such as ``password`` or ``credential`` is judged by how many
guesses an attacker would need: dynamic programming finds the cheapest way to
build it from common words, dates, repeats, keyboard walks and brute-force characters. Common are
the words that many documents of the collection hold; letters that no such word covers cost brute force.
``password: changeme`` costs few guesses and is left alone, ``pwd=x9$Kq!27v`` is a secret.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns, per_text
from chairside.session import shared_folder

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Words that announce a credential, and the value after them.
CONTEXT = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[_-]?key|(?:access|private|auth)[_-]?key)"""
    r"""["']?[ \t]*(?::=|=>|[:=])[ \t]*["'`]?([^\s"'`,;<>]{6,})"""
)
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")
KINDS = ("assign", "access", "hex", "password")

#: Common passwords and placeholders, most common first.
COMMON_WORDS = (
    "password", "admin", "welcome", "qwerty", "letmein", "login", "secret", "master", "dragon", "monkey",
    "changeme", "default", "guest", "root", "user", "test", "example", "sample", "hello", "summer",
    "winter", "spring", "autumn", "sunshine", "princess", "football", "baseball", "shadow", "superman", "love",
    "none", "null", "true", "false", "required", "optional", "string", "value", "your", "here",
)
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
#: Words of a collection that are kept at most (a few MB in every task), their letters, and documents that must hold one.
MOST_WORDS, LONGEST_WORD, LEAST_DOCUMENTS = 50_000, 20, 3
WORD = re.compile(r"[^\W\d_]+")
#: log10 guesses: a day and a year within a century, a keyboard walk's start and steps, a repeat.
ANY_DATE, ANY_YEAR, WALK_START, WALK_STEP, REPEAT_STEP = log10(365 * 100), 2.1, 1.7, 0.3, 0.1
YEAR = re.compile(r"(?:19|20)\d\d")
DAY = re.compile(
    r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d"
)
NEXT_KEYS = {p for row in KEY_ROWS for a, b in zip(row, row[1:], strict=False) for p in (a + b, b + a)}


def word_costs(words: Iterable[str]) -> dict[str, float]:
    """log10 of the guesses for each of ``words``, most common first."""
    return {w: log10(i + 2) for i, w in enumerate(dict.fromkeys(words))}


COMMON_COSTS = word_costs(COMMON_WORDS)


def guess_cost(value: str, costs: dict[str, float] = COMMON_COSTS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs.

    Costs of segments add up. A single pass keeps, per position, the best total (``best``) and the
    best total that ends in a running repeat or keyboard walk, so time is linear in the length.
    """
    low = value.lower()
    best = [0.0] + [float("inf")] * len(value)
    repeat = walk = float("inf")
    for i, c in enumerate(value):
        here = best[i]
        for n in range(2, min(LONGEST_WORD, len(value) - i) + 1):
            if (cost := costs.get(low[i : i + n])) is not None:
                best[i + n] = min(best[i + n], here + cost + 0.3 * (value[i : i + n] != low[i : i + n]))
        for found, cost in ((YEAR, ANY_YEAR), (DAY, ANY_DATE)) if c.isdigit() else ():
            if m := found.match(value, i):
                best[m.end()] = min(best[m.end()], here + cost)
        alphabet = 1.0 if c.isdigit() else log10(26) if c.isalpha() and c.isascii() else log10(33)
        again = i and value[i - 1] == c
        beside = i and low[i - 1 : i + 1] in NEXT_KEYS
        repeat = min(repeat + REPEAT_STEP if again else float("inf"), here + alphabet)
        walk = min(walk + WALK_STEP if beside else float("inf"), here + WALK_START)
        best[i + 1] = min(best[i + 1], here + alphabet, repeat, walk)
    return best[-1]


def find_secrets(text: str, least_cost: float = 9.0, costs: dict[str, float] = COMMON_COSTS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; ends are exclusive code points."""
    spans = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    low = text.lower()
    if any(h in low for h in HINTS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
        known, at, reached = sorted((a, b) for _, a, b in spans), 0, 0
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            while at < len(known) and known[at][0] <= start:
                reached = max(reached, known[at][1])  # the farthest end of all known spans that start before the value
                at += 1
            if end > reached and guess_cost(m[1], costs) >= least_cost:
                spans.append(("password", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def common_words(docs: DataFrame, text: str = "text", most: int = MOST_WORDS) -> list[str]:
    """Up to ``most`` words by the number of documents that hold them, most common first.

    Values in a credential context do not count, so that a secret in many copies is not taken for a word.
    """

    def count(batches):
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                low = value.lower()
                low = CONTEXT.sub(" ", low) if any(h in low for h in HINTS) else low
                found.update({w for w in WORD.findall(low) if 2 <= len(w) <= LONGEST_WORD})
                if len(found) > 500_000:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.where(F.col(text).isNotNull()).select(text).mapInArrow(count, "word string, n long")
    shared_folder(docs.sparkSession)
    counts = counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    # Words on a fine logarithmic scale of their counts show where the limit lies, so that hardly more than ``most`` are sent.
    counts = counts.withColumn("step", F.floor(64 * F.log2("n"))).checkpoint(eager=True)
    limit, words = 0, 0
    for limit, n in sorted(counts.groupBy("step").agg(F.count(F.lit(1))).collect(), reverse=True):
        words += n
        if words >= most:
            break
    return [r["word"] for r in counts.where(F.col("step") >= limit).orderBy(F.desc("n"), "word").limit(most).collect()]


def shared_costs(docs: DataFrame, text: str):
    """Broadcast costs of the well-known passwords and the common words of ``docs``."""
    return docs.sparkSession.sparkContext.broadcast(word_costs([*COMMON_WORDS, *common_words(docs, text)]))


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, text: str = "text", keep=None, least_cost: float = 9.0) -> DataFrame:
    """``docs`` with counts per known shape, a digest of those spans and ``spans`` with all of them.

    NULL and empty texts have no spans. Texts are read whole; repeated rows get equal results;
    columns named like an added one are replaced.
    """
    added = {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string", "spans": "string"}
    costs = shared_costs(docs, text)

    def one(raw: bytes) -> tuple:
        spans = find_secrets(raw.decode(), least_cost, costs.value)
        base = [s for s in spans if s[0] != "password"]
        counts = [sum(s[0] == k for s in base) for k in KINDS[:3]]
        return (*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans))

    return add_columns(docs, text, added, lambda: per_text(one), keep)


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", least_cost: float = 9.0) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; NULL texts stay NULL, other rows are unchanged."""
    costs = shared_costs(docs, text)

    def clean(value: str | None) -> str | None:
        if not value:
            return value
        parts, at = [], 0
        for _, start, end in find_secrets(value, least_cost, costs.value):
            if end > at:
                parts += [value[at : max(at, start)], mark] if start >= at else []
                at = end
        return "".join([*parts, value[at:]])

    order = docs.columns
    return add_columns(docs, text, {text: "string"}, lambda: lambda texts: [[clean(t) for t in texts.to_pylist()]]).select(*order)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document of ``source_dir``."""
    return scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"), keep=["doc_id"])
