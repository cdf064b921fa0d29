"""Conversation repair against trying every edit, over made-up turns."""

import hashlib
import itertools
import random
import re

from chairside.llm import conversation_repair as repair

WELL_FORMED = re.compile("(s?(ua)+)?")


def every_repair(codes):
    """Least (cost, edits) of all repairs that insert up to two turns in a place."""
    roles, faults = codes[::2], codes[1::2]
    found = []
    for edits in itertools.product("DRK", repeat=len(roles)):
        if any(f == "x" and e != "D" for e, f in zip(edits, faults, strict=True)):
            continue
        cost = sum({"D": 4, "R": 3, "K": 0}[e] + 3 * (f == "~" and e != "D") for e, f in zip(edits, faults, strict=True))
        turns = [{"D": [""], "R": "ua", "K": [r]}[e] for e, r in zip(edits, roles, strict=True)]
        for inserts in itertools.product(range(3), repeat=len(roles) + 1):
            choices = [c for n, t in zip(inserts, [*turns, [""]], strict=True) for c in (*["ua"] * n, t)]
            if any(WELL_FORMED.fullmatch("".join(c)) for c in itertools.product(*choices)):
                found.append((cost + 3 * sum(inserts), "".join("I" * n + e for n, e in zip(inserts, (*edits, ""), strict=True))))
    return min(found)


def test_parser_matches_every_edit():
    rng = random.Random(5)
    for _ in range(40):
        codes = "".join(rng.choice("ssuuuaaat ") + rng.choice("...~x") for _ in range(rng.randint(0, 3)))
        costs, audits = repair.parse(codes)
        found = min((c, a) for c, a in ((costs[i], audits[i]) for i in (0, 3)) if c >= 0)
        assert found == every_repair(codes), codes


def test_pieces_give_the_same_repair():
    rng = random.Random(6)
    for _ in range(40):
        codes = "".join(rng.choice("suuuaaat") + rng.choice("....~x") for _ in range(30))
        whole = repair.join_pieces([piece(codes)])
        cuts = sorted(2 * c for c in rng.sample(range(1, 30), 4))
        parts = repair.join_pieces([piece(codes[a:b]) for a, b in zip([0, *cuts], [*cuts, 60], strict=True)])
        assert parts[:3] == whole[:3] and " ".join(parts[3]).replace(" ", "") == whole[3][0].replace(" ", "")
        steps = whole[3][0].split(" ")
        roles = [codes[2 * i] if c == "k" else c.lower() for i, own in enumerate(steps) for c in own if c != "d"]
        assert WELL_FORMED.fullmatch("".join(roles))


def piece(codes):
    costs, audits = repair.parse(codes)
    return {"codes": codes, "costs": costs, "audits": audits}


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 4, "assistant", "Three"), (2, 4, "assistant", "Three"), (2, 5, "user", " \n"),
        (3, 0, None, None), (None, None, "user", "Yes."), (None, 3, "tool", "No."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    turns, report = repair.repair_conversations(frame)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 14, "KIKKDD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 0, 1, 3, "KR"),
    }
    texts = {}
    for r in sorted(turns.collect(), key=lambda r: (r["place"], r["step"])):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi!"] and texts[None] == ["user:Yes.", "assistant:No."]
    assert 3 not in texts
    digests = {r[0]: r[1] for r in repair.conversation_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    empty = repair.repair_conversations(frame.limit(0))
    assert empty[0].count() == empty[1].count() == 0


def test_a_very_long_conversation(spark):
    """Cut into pieces, and repaired as one."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5_001)]
    turns, report = repair.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    row = report.first()
    assert (row["cost"], row["audit"], row["illegal"]) == (3, "K" * 5_001 + "I", 0)
    assert turns.count() == 5_002
