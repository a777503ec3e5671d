import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from adpulse.llm.turn_repair import FOLLOWS, NOTHING, conversation_digests, repair

BLANK = " \t\n\v\f\r"
# The extra columns have names that the repair also uses.
SCHEMA = "conv_id long, turn long, role string, text string, place int, conversation string, row string"


def cheapest(turns):
    """The least cost and first audit by trying every edit at every turn; turns are (role, must go, truncated)."""

    @lru_cache(None)
    def best(i, role, inserted):
        found = []
        if i == len(turns):
            if role in (NOTHING, "a"):
                found.append((0, ""))
        else:
            own, gone, truncated = turns[i]
            steps = [("D", 4, role)]
            if not gone:
                if own == "s" and role == NOTHING:
                    steps.append(("K", 3 * truncated, "s"))
                fits = own == FOLLOWS[role]
                steps.append(("K" if fits else "R", 3 * truncated + 3 * (not fits), FOLLOWS[role]))
            for edit, cost, after in steps:
                rest = best(i + 1, after, 0)
                found.append((cost + rest[0], edit + rest[1]))
        if inserted < 3:
            rest = best(i, FOLLOWS[role], inserted + 1)
            found.append((3 + rest[0], "I" + rest[1]))
        return min(found, default=(1 << 30, ""))

    return best(0, NOTHING, 0)


def expected(rows):
    """The report and digest of one conversation's (turn, role, text)."""
    rows = sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    seen, faults = set(), []
    for _, role, text in rows:
        words = (text or "").rstrip(BLANK)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [(role or " ")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest(tuple((i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults)))
    lines, left = [], iter(rows)
    total = len(audit) - audit.count("D")
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            lines.append(f"{role if edit == 'K' else 'assistant' if (total - len(lines)) % 2 else 'user'}:{text or ''}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(seed, count, longest):
    """Made-up turns with missing, repeated, empty and cut ones."""
    rng = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rng.randrange(1, longest)):
            role = rng.choice(["user", "assistant", "system", None]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice(["Fine.", "Why?", "é ß\U0001f600!\n", "cut off", "", None, " \t"]) if rng.random() < 0.3 else f"Answer {turn}."
            if rng.random() > 0.1:
                rows += [(conv, rng.choice([None, 3]) if rng.random() < 0.05 else turn, role, text)] * rng.choice([1, 1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("window", [512, 4])
def test_equals_trying_every_edit(spark, window):
    rows = conversations(1, 60, 12) + [(-1, None, None, None)] * 3 + [(-2, 5, "user", "x" * 50_000), (None, 1, "user", "Hi.")] + [(-3, i * 3000, ("user", "assistant")[i % 2], f"{i}!") for i in range(90)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame([(*r, 0, "c", "r") for r in rows], SCHEMA)
    report, repaired = repair(turns, window)
    digests = dict(map(tuple, conversation_digests(repaired).collect()))
    got = {r[0]: (*r[1:], digests.get(r[0], hashlib.sha256(b"").hexdigest())) for r in report.collect()}
    by_conversation = defaultdict(list)
    for conv, *turn in rows:
        by_conversation[conv].append(tuple(turn))
    assert got == {conv: expected(turns) for conv, turns in by_conversation.items()}


def test_repaired_turns_keep_their_row(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "You there?"), (1, 2, "assistant", "Yes.")], "conv_id int, turn int, role string, text string")
    _, repaired = repair(turns)
    assert [(r["position"], r["role"], r["text"], r["row"] and r["row"]["turn"]) for r in repaired.orderBy("position").collect()] == [
        (0, "user", "Hi.", 0), (1, "assistant", "", None), (2, "user", "You there?", 1), (3, "assistant", "Yes.", 2)]


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    report, repaired = repair(turns)
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
