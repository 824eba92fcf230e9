"""Repairs are the cheapest of all possible edits, and equal a plain repair of every conversation.

All turns here are made up for the tests.
"""

import hashlib
import random
import re
from functools import lru_cache

from legwise.llm.conversation_repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, plan string, code string"


@lru_cache(None)
def plain_edits(turns, done="", empty=0):
    """Cheapest (cost, letters, initials) over all edits; at most two turns are inserted in one place."""
    found = []
    if not turns and re.fullmatch("(s?(ua)+)?", done):
        found.append((0, "", ()))
    if empty < 2:
        found += [(3 + c, "I" + e, ((r, None), *rest)) for r in "ua" if re.fullmatch("s?(ua)*u?", done + r)
                  for c, e, rest in [plain_edits(turns, done + r, empty + 1)]]
    if turns:
        (initial, fault), *others = turns
        others = tuple(others)
        extra = 3 if fault == "truncated" else 0
        c, e, rest = plain_edits(others, done, 0)
        found.append((4 + c, "D" + e, (("", None), *rest)))
        if fault not in ("blank", "duplicate"):
            for letter, r, cost in [("K", initial, 0), ("R", "u", 3), ("R", "a", 3)]:
                if re.fullmatch("s?(ua)*u?", done + r):
                    c, e, rest = plain_edits(others, done + r, 0)
                    found.append((cost + extra + c, letter + e, ((r, letter), *rest)))
    return min(found, default=(10 ** 6, "", ()), key=lambda f: f[:2])


def plain_repair(rows):
    """The whole result for the (turn, role, text) rows of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else
                 "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role[:1] or "-", fault))
    cost, audit, initials = plain_edits(tuple(turns))
    left, lines = iter(rows), []
    for letter, (initial, _) in zip(audit, initials):
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter != "D":
            lines.append(f"{role if letter == 'K' else {'u': 'user', 'a': 'assistant'}[initial]}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    count = [sum(f == kind for _, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return gaps, *count, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_equals_the_cheapest_of_all_edits(spark):
    dice = random.Random(5)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, ""]
    texts = ["Why?", "So it is.", "It is. \n", "It breaks off", "", " \n", None, "Né ?!", "\x1c"]
    rows = [(conv, dice.choice([None, *range(9)]), dice.choice(roles), dice.choice(texts), "x", "y")
            for conv in range(60) for _ in range(dice.randint(1, 9))]
    rows += [(None, 1, "user", "Hello.", "x", "y")]
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    want = {conv: plain_repair([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert got == want


def test_a_long_and_an_empty_conversation(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", "", "") for i in range(5000) if i != 2501]
    table = spark.createDataFrame(rows, COLUMNS)
    result, = repair_conversations(table).collect()
    assert (result["gaps"], result["illegal"], result["cost"]) == (1, 1, 3)
    assert result["audit"] == "K" * 2501 + "I" + "K" * 2498
    assert repair_conversations(table.limit(0)).count() == 0
