"""Repair the turn structure of conversations at the least cost.

A well-formed conversation is empty, or pairs of a user and an assistant turn, after at most one
system turn. Every turn is kept, given another role or deleted, and turns without text are
inserted, so that the roles fit this grammar. The parser follows all these choices at once over a
graph-structured stack: branches that reach the same stack top after the same turn merge, and the one with
the least (cost, list of edits) stays. The grammar has four tops, so each turn takes a fixed amount of work.

Turns are sorted into ranges, which cut a long conversation into pieces. A piece is parsed from each
possible top on its own; the few results of a conversation's pieces are then joined, and the chosen
edits go back to the turns by their place. So no task holds the turns of a whole conversation.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chairside.llm.batches import add_columns
from chairside.session import new_workspace

#: Where a role's turn leads from each stack top: "" before any turn, "s" and "u" after such a turn, "p" after a whole pair.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "p", ("p", "u"): "u"}
TOPS, ENDS = ("", "s", "u", "p"), ("", "p")
#: The role that an inserted turn, or one that changes its role, takes at each top.
FITTING = {top: role for top, role in NEXT if role != "s"}
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
ORDERLY = {"su", "ua", "au"}
BLANKS = " \t\n\v\f\r"
#: Turns in one piece, and codes of the pieces whose result is remembered.
PIECE, SHORT = 1024, 64

Branches = dict[str, tuple[int, str]]


def branch(tops: Branches, top: str, cost: int, edits: str) -> bool:
    """Add a branch; one that ends in the same top merges with it. Tells whether the new one stays."""
    better = top not in tops or (cost, edits) < tops[top]
    if better:
        tops[top] = cost, edits
    return better


def insert_turns(tops: Branches) -> Branches:
    """``tops`` with all branches that further inserted turns open."""
    todo = list(tops)
    while todo:
        top = todo.pop()
        cost, edits = tops[top]
        to = NEXT[top, FITTING[top]]
        if branch(tops, to, cost + INSERT, edits + "I"):
            todo.append(to)
    return tops


def parse(codes: str) -> tuple[list[int], list[str]]:
    """Cheapest costs (-1: none) and edits from each top to each other, over a piece of a conversation.

    ``codes`` has two characters per turn: the role's first letter, and ``x`` for a turn that must go,
    ``~`` for one that breaks off, ``.`` for others.
    """
    costs, audits = [], []
    for start in TOPS:
        tops = insert_turns({start: (0, "")})
        for role, fault in zip(codes[::2], codes[1::2], strict=True):
            after: Branches = {}
            extra = TRUNCATED * (fault == "~")
            for top, (cost, edits) in tops.items():
                branch(after, top, cost + DELETE, edits + "D")
                if fault != "x":
                    branch(after, NEXT[top, FITTING[top]], cost + REROLE + extra, edits + "R")
                    if (top, role) in NEXT:
                        branch(after, NEXT[top, role], cost + extra, edits + "K")
            tops = insert_turns(after)
        found = [tops.get(end, (-1, "")) for end in TOPS]
        costs += [cost for cost, _ in found]
        audits += [edits for _, edits in found]
    return costs, audits


def steps_of(codes: str, edits: str, top: str) -> tuple[str, str]:
    """What becomes of each turn, separated by blanks, and the top that is left.

    ``k`` kept, ``d`` deleted, ``u`` or ``a`` its new role, ``U`` or ``A`` a turn inserted there.
    """
    steps, at = [""], 0
    for edit in edits:
        if edit == "I":
            steps[-1] += FITTING[top].upper()
            top = NEXT[top, FITTING[top]]
            continue
        steps[-1] += {"K": "k", "D": "d", "R": FITTING[top]}[edit]
        top = top if edit == "D" else NEXT[top, FITTING[top] if edit == "R" else codes[at]]
        at += 2
        steps.append("")
    return " ".join([*steps[:-2], "".join(steps[-2:])]), top


def join_pieces(pieces: list[dict]) -> tuple[int, str, int, list[str]]:
    """(cost, edits, disorderly neighbours, steps of each piece) of one conversation from its parsed pieces."""
    tops: dict[str, tuple[int, str, tuple]] = {"": (0, "", ())}
    for piece in pieces:
        after: dict[str, tuple[int, str, tuple]] = {}
        for top, (cost, edits, cuts) in tops.items():
            row = TOPS.index(top) * len(TOPS)
            for i, to in enumerate(TOPS, row):
                if piece["costs"][i] >= 0:
                    own = piece["audits"][i]
                    new = cost + piece["costs"][i], edits + own, (cuts, own)
                    if to not in after or new[:2] < after[to][:2]:
                        after[to] = new
        tops = after
    cost, edits, cuts = min((tops[end] for end in ENDS if end in tops), key=lambda t: t[:2])
    chosen = []
    while cuts:
        cuts, own = cuts
        chosen.append(own)
    roles = "".join(p["codes"][::2] for p in pieces)
    illegal, top, steps = sum(a + b not in ORDERLY for a, b in zip(roles, roles[1:], strict=False)), "", []
    for piece, own in zip(pieces, reversed(chosen), strict=True):
        done, top = steps_of(piece["codes"], own, top)
        steps.append(done)
    return cost, edits, illegal, steps


def parse_batch():
    known = lru_cache(50_000)(parse)
    return lambda codes: tuple(zip(*[known(c) if len(c) <= SHORT else parse(c) for c in codes.to_pylist()], strict=True))


def join_batch():
    return lambda conversations: tuple(zip(*map(join_pieces, conversations.to_pylist()), strict=True))


def marked_turns(turns: DataFrame) -> DataFrame:
    """Non-empty ``turns`` (conv_id, turn, role, text) with their ``place`` in order and their first ``fault``."""
    order = ["conv_id", "turn", "role", "text"]
    path = new_workspace(turns.sparkSession, "turns")
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ends = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    same = [F.xxhash64(F.lit(i), *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("conv_id", "role", "text")]) for i in (0, 1)]
    placed.select("*", ends.alias("ends"), same[0].alias("a"), same[1].alias("b")).write.parquet(path)
    placed = turns.sparkSession.read.parquet(path)
    repeated = placed.where("ends <> ''").groupBy("a", "b").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    fault = (
        F.when(F.col("ends") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("ends").isin(".", "!", "?"), "truncated")
    )
    return placed.join(repeated.drop("n"), ["a", "b"], "left").withColumn("fault", fault).drop("a", "b", "first", "ends")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns count in the order of ``turn``, NULL
    first, ties by role and text. Blank turns, and those whose role and text stood before, must go; one that
    does not end in a full stop, exclamation or question mark costs extra if it stays. NULL texts and roles count as empty, and
    rows with a NULL ``conv_id`` form one conversation. An empty table gives two empty ones.

    Turns: conv_id, place and step (their order), edit (K kept, R new role, I inserted), role, text. Report: conv_id, gaps in the numbering,
    ``blank``, ``duplicate`` and ``truncated`` turns by first fault, ``illegal`` neighbours, ``cost``, and ``audit``, all edits in order, D for deleted.
    """
    value = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    marked = marked_turns(turns.select("conv_id", "turn", value[0].alias("role"), value[1].alias("text")))
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "~").otherwise(".")
    codes = F.concat(F.rpad(F.left("role", F.lit(1)), 1, " "), code)
    piece = F.floor(F.col("place") / PIECE)
    listed = marked.select("conv_id", "place", codes.alias("code")).groupBy("conv_id", piece.alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("place", "code"))).alias("turns"),
    ).select("conv_id", F.col("turns")[0]["place"].alias("first"), F.array_join("turns.code", "").alias("codes"))
    parsed = add_columns(listed, "codes", {"costs": "array<int>", "audits": "array<string>"}, parse_batch)
    whole = parsed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("first", "codes", "costs", "audits"))).alias("pieces"))
    whole = whole.withColumn("firsts", F.col("pieces.first"))
    added = {"cost": "long", "audit": "string", "illegal": "long", "steps": "array<string>"}
    joined = add_columns(whole, "pieces", added, join_batch, ["conv_id", "firsts"]).checkpoint(eager=True)

    steps = joined.select(F.explode(F.arrays_zip("firsts", "steps")).alias("p")).select("p.firsts", F.posexplode(F.split("p.steps", " ")).alias("at", "steps"))
    steps = steps.select((F.col("firsts") + F.col("at")).alias("place"), F.posexplode(F.split("steps", "")).alias("step", "mark"))
    mark, new_role = F.col("mark"), F.when(F.lower("mark") == "u", ROLES["u"]).otherwise(ROLES["a"])
    edit = F.when(mark == "k", "K").when(mark.isin("U", "A"), "I").otherwise("R")
    repaired = marked.select("conv_id", "place", "role", "text").join(steps.where("mark not in ('d', '')"), "place").select(
        "conv_id", "place", "step", edit.alias("edit"), F.when(mark == "k", F.col("role")).otherwise(new_role).alias("role"),
        F.when(mark.isin("U", "A"), "").otherwise(F.col("text")).alias("text"),
    )
    counts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    report = counts.alias("c").join(joined.alias("j"), F.expr("c.conv_id <=> j.conv_id")).select("c.*", "illegal", "cost", "audit")
    return repaired, report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, in order of place and step.

    A digest has to see a conversation from its first turn to its last, so one task reads it, turn by turn, and keeps none.
    """

    def digest(batches):
        now, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True):
                if running is None or conv != now:
                    if running is not None:
                        done.append((now, running.hexdigest()))
                    now, running = conv, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    running.update(f"\n{role}:{text}".encode())
            yield to_rows(done)
        if running is not None:
            yield to_rows([(now, running.hexdigest())])

    kind = turns.schema["conv_id"].dataType.simpleString()

    def to_rows(done):
        convs, digests = zip(*done, strict=True) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(convs, pa.string()), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    found = ordered.select(F.col("conv_id").cast("string"), "role", "text").mapInArrow(digest, "conv_id string, sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
