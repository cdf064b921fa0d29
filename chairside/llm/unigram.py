"""Encode text into SentencePiece pieces with the unigram model, and decode it again.

White space is written as a marker, and every text starts with one. Of all ways to cut a text
into pieces, the one with the largest sum of log scores is taken (Viterbi). Pieces are looked up in a
double-array trie over their UTF-8 bytes: from state ``s`` byte ``b`` leads to ``base[s] + b`` if
``check`` holds ``s`` there. A character that no piece covers falls back to its bytes.

Pieces never contain a marker after another character, so each word can be cut on its own.
All new distinct words of a batch go through the trie together, one numpy step per byte; words that
have no others of their length, such as a long text without blanks, go through it alone.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chairside.llm.batches import add_columns
from chairside.llm.vocabulary import WordIds

MARK = "▁".encode()
#: Words of similar length that are worth a numpy step per byte.
TOGETHER = 64
#: Log score of a character without a piece, below the lowest score of all pieces.
UNKNOWN_PENALTY = 10.0


@dataclass
class DoubleArray:
    """``value`` is the piece that ends at a state, or -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_trie(pieces: list[bytes]) -> DoubleArray:
    """Double-array trie that maps ``pieces[i]`` to ``i``; state 0 is the root."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for i, piece in enumerate(pieces):
        node = 0
        for b in piece:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = i
    window = 1024
    size = 2 * len(children) + 512 * window
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    free = np.ones(size, bool)
    free[:256] = False  # a first byte leads beyond them
    state, first, recent, queue = {0: 0}, 256, 1, [0]
    while queue:
        node = queue.pop()
        at = state[node]
        value[at] = ends[node]
        if not (steps := sorted(children[node])):
            continue
        first += int(free[first:].argmax())
        start = max(1, first - steps[0], recent if len(steps) > 1 else 1)
        while len(steps) > 1 or start + steps[0] != first:  # the first place where all of the node's bytes lead to free states
            fits = np.logical_and.reduce([free[start + b : start + b + window] for b in steps])
            if fits.any():
                start += int(fits.argmax())
                break
            start += window
        recent = start if len(steps) > 1 else recent  # gaps left behind are filled by nodes with one child
        base[at] = start
        for b in steps:
            free[start + b], check[start + b], state[children[node][b]] = False, at, start + b
            queue.append(children[node][b])
    used = int(np.flatnonzero(~free).max()) + 257
    return DoubleArray(base[:used], check[:used], value[:used])


def log_scores(scores: np.ndarray) -> np.ndarray:
    """Log probabilities of pieces. Files of merge ranks (0, -1, -2, ...) get theirs from Zipf's law."""
    if len(scores) < 2 or (scores != np.round(scores)).any():
        return scores
    return -np.log(2.7 - scores) - np.log(np.log(len(scores)))


class UnigramModel:
    """Pieces and log scores of a SentencePiece file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        file = SentencePieceProcessor(model_file=path)
        ids = range(file.get_piece_size())
        text = [file.id_to_piece(i).encode() for i in ids]
        special = [file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i) for i in ids]
        self.ids = np.array([i for i in ids if not special[i]], np.int32)
        self.scores = log_scores(np.array([file.get_score(int(i)) for i in self.ids]))
        self.byte_ids = np.array([file.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.unknown_score = self.scores.min() - UNKNOWN_PENALTY
        pieces = [text[i] for i in self.ids]
        if any("▁" in p.decode().lstrip("▁") for p in pieces):
            raise ValueError("a piece holds a white-space marker after another character")
        self.trie = build_trie(pieces)
        self.plain = [b"" if file.is_control(i) else t for i, t in enumerate(text)]
        for b, i in enumerate(self.byte_ids):
            self.plain[i] = bytes([b])

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """32-bit ids, as bytes, of each word (marker included)."""
        out: list[bytes] = [b""] * len(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            longest = max(16, int(lengths[order[at]]) * 5 // 4)
            most = max(1, (1 << 21) // longest)
            end = min(int(np.searchsorted(lengths[order], longest, "right")), at + most)
            chosen = order[at:end]
            own = [words[i] for i in chosen]
            for i, ids in zip(chosen, self._viterbi(own) if len(own) >= TOGETHER else map(self._viterbi_alone, own), strict=True):
                out[i] = ids
            at = end
        return out

    def _viterbi(self, words: list[bytes]) -> list[bytes]:
        n, width = len(words), max(map(len, words), default=0)
        if not width:
            return [b""] * n
        text = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        size = np.fromiter(map(len, words), np.int64, n)
        lead = (text & 0xC0) != 0x80  # first byte of a character
        best = np.full((n, width + 1), -np.inf)
        best[:, 0] = 0
        came, piece = np.zeros((n, width + 1), np.int32), np.full((n, width + 1), -1, np.int32)
        trie = self.trie
        for i in range(width):
            rows = np.flatnonzero((size > i) & lead[:, i])
            char = 1 + (text[rows, i] >= 0xC0) + (text[rows, i] >= 0xE0) + (text[rows, i] >= 0xF0).astype(np.int64)
            here, single = best[rows, i], np.zeros(len(rows), bool)
            live, state = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for j in range(i, width):
                step = trie.base[state] + text[rows[live], j].astype(np.int64)
                good = (trie.check[step] == state) & (size[rows[live]] > j)
                live, state = live[good], step[good]
                if not len(live):
                    break
                found = trie.value[state]
                hit = found >= 0
                who, what = live[hit], found[hit]
                single[who] |= char[who] == j + 1 - i
                self._improve(best, came, piece, rows[who], j + 1, here[who] + self.scores[what], i, self.ids[what])
            lone = np.flatnonzero(~single)
            for length in np.unique(char[lone]):
                who = lone[char[lone] == length]
                self._improve(best, came, piece, rows[who], i + length, here[who] + self.unknown_score, i, np.int32(-1))
        return [self._trace(words[r], came[r], piece[r]) for r in range(n)]

    def _viterbi_alone(self, word: bytes) -> bytes:
        base, check, value = (memoryview(x) for x in (self.trie.base, self.trie.check, self.trie.value))
        scores, ids, size = memoryview(self.scores), memoryview(self.ids), len(word)
        best = array("d", [-np.inf]) * (size + 1)
        came, piece = array("i", [0]) * (size + 1), array("i", [-1]) * (size + 1)
        best[0], start = 0.0, 0
        while start < size:
            here, state, end = best[start], 0, start
            after = start + 1 + (word[start] >= 0xC0) + (word[start] >= 0xE0) + (word[start] >= 0xF0)
            covered = False
            while end < size and check[step := base[state] + word[end]] == state:
                state, end = step, end + 1
                if (found := value[state]) >= 0:
                    covered |= end == after
                    if here + scores[found] > best[end]:
                        best[end], came[end], piece[end] = here + scores[found], start, ids[found]
            if not covered and here + self.unknown_score > best[after]:
                best[after], came[after], piece[after] = here + self.unknown_score, start, -1
            start = after
        return self._trace(word, came, piece)

    @staticmethod
    def _improve(best, came, piece, rows, end, score, start, what) -> None:
        better = score > best[rows, end]
        rows = rows[better]
        best[rows, end], came[rows, end] = score[better], start
        piece[rows, end] = what[better] if what.ndim else what

    def _trace(self, word: bytes, came: np.ndarray, piece: np.ndarray) -> bytes:
        end, ids = len(word), []
        came, piece = came.tolist(), piece.tolist()
        while end:
            start = came[end]
            ids += [piece[end]] if piece[end] >= 0 else self.byte_ids[list(word[start:end])][::-1].tolist()
            end = start
        return np.array(ids[::-1], np.int32).tobytes()

    def decode(self, ids) -> str:
        """Text of ``ids``: bytes are joined, markers become blanks, the first marker goes."""
        raw = b"".join(map(self.plain.__getitem__, ids))
        return raw.removeprefix(MARK).replace(MARK, b" ").decode(errors="replace")


def marked_words(text: bytes) -> list[bytes]:
    """Cut before each run of blanks, written as markers; empty text has no words."""
    if not text:
        return []
    words, run = [], b""
    for part in (MARK + text.replace(b" ", MARK)).split(MARK)[1:]:
        run += MARK
        if part:
            words.append(run + part)
            run = b""
    return [*words, run] if run else words


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", keep=None) -> DataFrame:
    """``docs`` with ``ids`` (the pieces of the whole text), ``n_ids`` and ``decoded``, whether decoding restores it.

    NULL and empty texts have no ids. A text that holds the marker character itself decodes to a
    blank there, so ``decoded`` is false. Columns named like an added one are replaced.
    """

    shared = docs.sparkSession.sparkContext.broadcast(UnigramModel(model_file))

    def start():
        model = shared.value
        encode = WordIds(model.encode_words, marked_words)

        def work(texts: pa.Array):
            raw = texts.cast(pa.binary()).to_pylist()
            parts = list(encode(raw))
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
            flat = np.frombuffer(b"".join(parts), np.int32)
            same = [model.decode(flat[a:b].tolist()).encode() == (t or b"") for t, a, b in zip(raw, ends, ends[1:], strict=False)]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)), np.diff(ends), same

        return work

    return add_columns(docs, text, {"ids": "array<int>", "n_ids": "long", "decoded": "boolean"}, start, keep)


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pieces of every document in ``source_dir``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), model, keep=["doc_id"])
