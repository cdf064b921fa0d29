"""Pack tokenised documents into training sequences of fixed length with little padding.

Each document's token ids, closed by an end id, are placed whole; only longer ones are cut.
The sum-of-squares rule decides where: of all open sequences that have room, take the one after
which the squared counts of open sequences per remaining gap add up to the least. This keeps
every kind of gap available for later documents. A new sequence is opened only when no open one
has room. Longer pieces go first.

Pieces are dealt by hash into groups of bounded size which are packed independently, so the
work spreads over the cluster; a group leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns, per_text
from chairside.llm.terms import LONGEST_KEPT
from chairside.session import shared_folder


#: Words of printable ASCII and precomposed Latin letters, and how they fall apart once lower-cased.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
PROBE = "It's we'LL O'Neil 'tis x86-64, ÀÉß straße!!?#1 'd'm (a_b) ñandú... '' don't5"


@lru_cache(1)
def load_tokenizer(path: str):
    """The tokenizer of this Python worker. Only the model is shared by its tasks; what a task learns of words goes with it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class PartTokens(dict):
    """Memo from a lower-case part of a word to its token ids, asked of a merge model."""

    def __init__(self, model, byte_text: dict[int, str]):
        super().__init__()
        self.merge, self.byte_text = model.tokenize, byte_text

    def __missing__(self, text: str) -> bytes:
        tokens = self.merge(text if text.isascii() else text.translate(self.byte_text))
        own = array("i", [t.id for t in tokens]).tobytes()
        if len(text) <= LONGEST_KEPT:
            self[text] = own
        return own


class WordTokens(dict):
    """Memo from a word's UTF-8 bytes to its 32-bit token ids, filled by a tokenizer file.

    The file's pre-tokenizer must drop white space, so that words are independent. Most words
    are plain, and for them the file's merge model is asked directly, part by part. All others, such as
    those that hold an added token like ``<|endoftext|>``, and all words if the file splits ``PROBE`` in another way, take the whole tokenizer, which is
    several times slower. Long words are not kept.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import pre_tokenizers

        self.tokenizer = load_tokenizer(path)
        added = [re.escape(t.content.lower()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.holds_added = re.compile("|".join(added) or "(?!)").search
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.parts = PartTokens(self.tokenizer.model, {c: as_bytes(chr(c))[0][0] for c in range(0xC0, 0x100)})
        self.direct = True
        self.direct = all(self[w.encode()] == self.whole(w) for w in PROBE.split())
        self.clear()

    def whole(self, word: str) -> bytes:
        return array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        low = word.lower()
        plain = self.direct and (word.isascii() and word.isprintable() or PLAIN.fullmatch(word))
        if plain and not self.holds_added(low):
            own = self.parts[low] if low.isalpha() else b"".join(map(self.parts.__getitem__, PARTS.findall(low)))
        else:
            own = self.whole(word)
        if len(raw) <= LONGEST_KEPT:
            self[raw] = own
        return own

    def ids(self, text: bytes, most_words: int = 1_000_000) -> bytes:
        """Ids of a whole text. The memo is emptied when it grows large, which changes no result."""
        found = b"".join(map(self.__getitem__, text.split()))
        for memo, most in ((self, most_words), (self.parts, most_words // 2)):
            if len(memo) > most:
                memo.clear()
        return found


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str, text: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document cut after each ``capacity`` ids."""

    def start():
        words, last = WordTokens(tokenizer), end_id.to_bytes(4, "little")

        def one(raw: bytes) -> tuple:
            own = words.ids(raw) + last
            cuts = [own[i : i + 4 * capacity] for i in range(0, len(own), 4 * capacity)]
            return [len(c) // 4 for c in cuts], [zlib.crc32(c) for c in cuts]

        return per_text(one)

    cut = add_columns(docs, text, {"lengths": "array<int>", "sums": "array<long>"}, start, [doc_id])
    return cut.select(doc_id, F.posexplode(F.arrays_zip("lengths", "sums")).alias("piece", "p")).select(
        doc_id, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        F.col("p.lengths").cast("long").alias("length"), F.col("p.sums").alias("ids_crc32"),
    )


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by the sum-of-squares rule, longest first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    used, never = 0, np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        before, after = counts[size:capacity], counts[: capacity - size]
        change = np.where(before > 0, 2 * (after - before) + 2, never)
        if len(change) and before[0]:
            change[0] = 1 - 2 * before[0]  # exactly filled, so no longer open
        gap = size + int(change.argmin()) if len(change) else capacity
        if gap == capacity or change[gap - size] == never:
            gap, number, used = capacity, used, used + 1
        else:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_by_gap[gap - size].append(number)
    return sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, group_pieces: int = 16_384,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset``; offsets leave no gaps.

    NULL and empty texts are packed as a single end id. Repeated rows are packed each on their
    own. ``group_pieces`` is about how many pieces are packed together in one task.
    """
    shared_folder(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity, end_id, doc_id, text).checkpoint(eager=True)
    groups = pieces.count() // group_pieces + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=rows["sequence_id"] + sequence * groups, offset=offset)

    group = F.pmod(F.xxhash64(doc_id, "piece"), F.lit(groups)).cast("long")
    grouped = pieces.withColumn("sequence_id", group).withColumn("offset", F.lit(0).cast("long"))
    return grouped.groupBy("sequence_id").applyInPandas(pack, grouped.schema)


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents of ``source_dir`` packed into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer)
