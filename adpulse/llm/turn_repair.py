"""Repair of conversations whose turns do not alternate.

A sound conversation may open with a system turn and then has a user's and an
assistant's turn in turns. Turns are kept, given the other role, deleted or inserted
so that the costs are least: a Wagner-Fischer alignment with the alternating
string of every feasible length. Strings that end alike share their alignments, so one
table for each last letter holds all lengths. A first, simple repair bounds the
costs; cells so far off its length that they must cost more are left out (Ukkonen's band).

Long conversations are aligned in windows, each for every role that may stand before
and after it. The cheapest chain of windows is the repair of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.ranks import numbered
from adpulse.sinks.workspace import materialized, run_folder

BLANKS = " \t\n\v\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
FAR = 1 << 40
WINDOW = 512
# Before any turn; then the initials of system, user and assistant.
NOTHING = "-"
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {NOTHING: "u", "s": "u", "u": "a", "a": "u"}
# What ends a conversation that breaks off after each role.
CLOSING = {NOTHING: "", "a": "", "u": "I", "s": "II"}
LEGAL = {"su", "ua", "au"}
# A turn that must go; other turns are coded by their initial, in upper case if they are truncated.
GONE = "-"


class Alignments:
    """Least costs of turning the turns of `codes` from number i on into the last r letters of the string that alternates and ends with `last`."""

    def __init__(self, codes: str, last: str):
        self.codes, self.last = codes, last
        n = len(codes)
        self.live = np.append(np.cumsum([c != GONE for c in codes[::-1]], dtype=int)[::-1], 0)
        spare = first_repair(codes)
        truncated = sum(c.isupper() for c in codes)
        self.fewer = min(spare, truncated + max(0, spare - truncated) // DELETE)
        width = self.fewer + spare // INSERT + 1
        steps = np.arange(width)
        table = np.full((n + 1, width + 1), FAR)
        table[n, self.fewer] = 0
        for i in range(n - 1, -1, -1):
            below, length = table[i + 1], self.live[i] - self.fewer + steps
            if codes[i] == GONE:
                here = below[:-1] + DELETE
            else:
                role = codes[i].lower()
                wrong = (length % 2 == 1) != (role == last) if role in ROLES else np.ones(width, dtype=bool)
                here = np.minimum(below[1:] + DELETE, below[:-1] + wrong * REROLE + codes[i].isupper() * TRUNCATED)
            here[length < 0] = FAR
            table[i, :-1] = np.minimum.accumulate(here - INSERT * steps) + INSERT * steps
        self.table = table.tolist()

    def cost(self, i: int, r: int) -> int:
        at = r - self.live[i] + self.fewer
        return self.table[i][at] if r >= 0 and 0 <= at < len(self.table[i]) - 1 else FAR

    def lengths(self, i: int, first: str) -> Iterator[int]:
        """Lengths within the band of the strings that start with `first`."""
        low = max(1, self.live[i] - self.fewer)
        odd = first == self.last
        return range(low + (low % 2 != odd), self.live[i] - self.fewer + len(self.table[i]) - 1, 2)

    def audit(self, i: int, r: int) -> str:
        """The initials of the cheapest edits, the first in ASCII order if there are several."""
        edits = []
        while i < len(self.codes) or r:
            cost = self.cost(i, r)
            if i < len(self.codes) and self.cost(i + 1, r) + DELETE == cost:
                edits.append("D")
                i += 1
            elif self.cost(i, r - 1) + INSERT == cost:
                edits.append("I")
                r -= 1
            else:
                fits = (self.codes[i].lower() == self.last) == (r % 2 == 1) and self.codes[i].lower() in ROLES
                edits.append("K" if fits else "R")
                i, r = i + 1, r - 1
        return "".join(edits)


def first_repair(codes: str) -> int:
    """What some repair costs at most beyond the unavoidable, whatever stands before and after the turns.

    Where a role does not fit, the missing turn is inserted, or a role that never fits is replaced. To start with the
    other role takes one more insertion, to end with the other one a new role and an insertion.
    """
    expected, faults = "", 0
    for role in codes.lower().replace(GONE, ""):
        if role not in ROLES:
            faults += 1
            expected = FOLLOWS[expected or "a"]
        else:
            faults += role != (expected or role)
            expected = FOLLOWS[role]
    return INSERT * faults + INSERT + REROLE + INSERT


@lru_cache(maxsize=16)
def alignments(codes: str) -> list[Alignments]:
    return [Alignments(codes, last) for last in ROLES]


@lru_cache(maxsize=20_000)
def window_repairs(codes: str, before: str) -> dict[str, tuple[int, str]]:
    """For each role that may stand at the end of a window, the least cost and its first audit. Turns are inserted before others only."""
    n = len(codes)
    found = {before: (DELETE * n, "D" * n)}

    def offer(after: str, cost: int, audits) -> None:
        if cost < FAR and cost <= found.get(after, (FAR,))[0]:
            best = min(audits)
            found[after] = min(found.get(after, (FAR, "")), (cost, best))

    def align(i: int, first: str, so_far: int, audit: str) -> None:
        for table in alignments(codes):
            costs = {r: table.cost(i, r) for r in table.lengths(i, first)}
            least = min(costs.values(), default=FAR)
            offer(table.last, so_far + least if least < FAR else FAR, (audit + table.audit(i, r) for r, c in costs.items() if c == least))

    align(0, FOLLOWS[before], 0, "")
    if before == NOTHING:
        for i, code in enumerate(codes):
            if code in "sS":
                kept = TRUNCATED * (code == "S")
                offer("s", DELETE * (n - 1) + kept, ["D" * i + "K" + "D" * (n - 1 - i)])
                align(i + 1, "u", DELETE * i + kept, "D" * i + "K")
    return found


def chain(windows: list[dict]) -> tuple[int, str, list[str]]:
    """The cheapest way through the windows of a conversation: cost, audit, and the audits of the windows and of what closes the last."""
    best = {NOTHING: (0, "", [])}
    for window in windows:
        following: dict[str, tuple] = {}
        for way in window["ways"]:
            if way["before"] in best:
                cost, audit, parts = best[way["before"]]
                new = (cost + way["cost"], audit + way["audit"], [*parts, way["audit"]])
                following[way["after"]] = min(new, following.get(way["after"], new))
        best = following
    return min((cost + INSERT * len(CLOSING[role]), audit + CLOSING[role], [*parts, CLOSING[role]]) for role, (cost, audit, parts) in best.items())


def all_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repairs of each window, and how many of its neighbouring turns have roles that do not follow each other."""
    way = pa.struct([("before", pa.string()), ("after", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
    for batch in batches:
        ways, illegal = [], []
        for window, codes, initials in zip(*(batch.column(c).to_pylist() for c in ("window", "codes", "initials"))):
            ways.append([
                {"before": before, "after": after, "cost": cost, "audit": audit}
                for before in (FOLLOWS if window else [NOTHING]) for after, (cost, audit) in window_repairs(codes, before).items()
            ])
            illegal.append(sum(initials[i:i + 2] not in LEGAL for i in range(len(initials) - 1)))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conversation", "window", "initials")), pa.array(illegal, pa.int64()), pa.array(ways, pa.list_(way))],
            ["conversation", "window", "initials", "illegal", "ways"])


def cheapest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repair of each conversation from those of its windows."""
    for batch in batches:
        found = []
        for windows in batch.column("windows").to_pylist():
            cost, audit, parts = chain(windows)
            illegal = sum(w["illegal"] for w in windows) + sum(a["initials"][-1] + b["initials"][0] not in LEGAL for a, b in zip(windows, windows[1:]))
            found.append((illegal, cost, audit, parts))
        kinds = {"illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "parts": pa.list_(pa.string())}
        columns = zip(*found) if found else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column("conversation"), *map(pa.array, columns, kinds.values())], ["conversation", *kinds])


def repaired_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per repaired turn of a window: its position, the turn that it comes from unless it is inserted, and its role unless that is kept."""
    for batch in batches:
        owner, place, position, role = [], [], [], []
        for row, (audit, at, after, total) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "first_turn", "turns_left", "total")))):
            length = len(audit) - audit.count("D")
            for edit in audit:
                if edit != "D":
                    owner.append(row)
                    place.append(None if edit == "I" else at)
                    position.append(total - after - length)
                    # A repaired conversation ends with the assistant.
                    role.append(None if edit == "K" else ROLES["a" if (after + length) % 2 else "u"])
                    length -= 1
                at += edit != "I"
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(pa.array(owner, pa.int64())), pa.array(place, pa.int64()), pa.array(position, pa.int64()), pa.array(role, pa.string())],
            ["conversation", "place", "position", "new_role"])


def placed_turns(turns: DataFrame, folder: str) -> DataFrame:
    """All `turns` as `row` with their conversation, their place in it and their first fault, stored in `folder`."""
    text, turn = F.coalesce("row.text", F.lit("")), F.col("row.turn")
    rows = turns.select(F.struct(turns["conv_id"]).alias("conversation"), F.struct(*(turns[c] for c in turns.columns)).alias("row"))
    # Nulls come first, so their slice lies before all others.
    rows = rows.withColumn("slice", F.coalesce(F.floor(turn / 4096), F.lit(-(1 << 62))))
    placed = numbered(rows, ["conversation"], "slice", ["row.turn", "row.role", "row.text"], "place").drop("slice")
    stripped = F.rtrim(text, F.lit(BLANKS))
    flagged = placed.select(
        "*", F.struct("row.role", F.sha2(text, 256).alias("text")).alias("content"),
        F.when(stripped == "", "blank").when(~F.substring(stripped, -1, 1).isin(".", "!", "?"), "truncated").alias("flaw"))
    return materialized(flagged, f"{folder}/placed")


def repair(turns: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation of (conv_id, turn, role, text) and the repaired turns.

    The first result has one row per conversation: conv_id, gaps (turn numbers that are missing between the least and the
    greatest), the turns whose first fault is to be blank, duplicate (role and text occurred before) or truncated (no `.`, `!` or
    `?` ends them), illegal (neighbours whose roles do not follow each other), cost and audit (the initials of Keep, Rerole,
    Delete and Insert in order). Blank and duplicate turns are always deleted. Of repairs that cost the same, the
    audit that comes first in ASCII order is taken.

    The second has the repaired turns: conv_id, position (from 0), role, text and `row`, a struct of all columns
    of the turn that it comes from, null if it was inserted; inserted texts are empty.

    Turns stand in order of turn, null first, then role and text. A null text is empty, a null role fits nowhere, null conv_ids
    are one conversation. An empty table gives two empty ones.
    """
    folder = run_folder(turns.sparkSession, "turn-repair")
    placed = placed_turns(turns, folder)
    again = placed.groupBy("conversation", "content").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    fault = F.when(F.col("flaw") == "blank", "blank").when(F.col("place") > F.col("first"), "duplicate").otherwise(F.col("flaw"))
    light = materialized(
        placed.select("conversation", "content", "place", "flaw", "row.turn", F.rpad(F.coalesce("row.role", F.lit("")), 1, " ").alias("initial"))
        .join(again, ["conversation", "content"], "left")
        .select("conversation", "place", "turn", "initial", fault.alias("fault")),
        f"{folder}/faults",
    )
    count = lambda kind: F.count_if(F.col("fault") == kind).alias(kind)
    missing = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    counts = light.groupBy("conversation").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"))

    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    in_order = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "initial")))
    windows = (
        light.groupBy("conversation", F.floor(F.col("place") / window).alias("window")).agg(in_order.alias("turns"))
        .select("conversation", "window", F.array_join("turns.code", "").alias("codes"), F.array_join("turns.initial", "").alias("initials"))
    )
    conversation = f"conversation {windows.schema['conversation'].dataType.simpleString()}"
    ways = windows.mapInArrow(all_ways, f"{conversation}, window long, initials string, illegal long, ways array<struct<before: string, after: string, cost: long, audit: string>>")
    whole = ways.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("window", "initials", "illegal", "ways"))).alias("windows"))
    repairs = materialized(whole.mapInArrow(cheapest, f"{conversation}, illegal long, cost long, audit string, parts array<string>"), f"{folder}/repairs")
    report = counts.join(repairs, "conversation").select("conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    kept = lambda audits: F.aggregate(audits, F.lit(0).cast("long"), lambda total, audit: total + F.length(F.replace(audit, F.lit("D"), F.lit(""))))
    parts = repairs.select("conversation", "parts", F.posexplode("parts").alias("number", "audit")).select(
        "conversation", "audit", (F.col("number") * F.lit(window).cast("long")).alias("first_turn"),
        kept(F.slice("parts", F.col("number") + 2, F.size("parts"))).alias("turns_left"), kept(F.col("parts")).alias("total"))
    edited = parts.mapInArrow(repaired_turns, f"{conversation}, place long, position long, new_role string")
    repaired = edited.join(placed.select("conversation", "place", "row"), ["conversation", "place"], "left").select(
        "conversation.conv_id", "position", F.coalesce("new_role", "row.role").alias("role"), F.coalesce("row.text", F.lit("")).alias("text"), "row")
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256): a digest of each conversation's `role:text` lines by position, one turn in memory at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        done = lambda: pa.RecordBatch.from_arrays([current, pa.array([state.hexdigest()])], ["conversation", "sha256"])
        for batch in batches:
            keys = batch.column("conversation")
            for i, (key, line) in enumerate(zip(keys.to_pylist(), batch.column("line").to_pylist())):
                if state is not None and key == current[0].as_py():
                    state.update(b"\n" + line.encode())
                    continue
                if state is not None:
                    yield done()
                current, state = keys.slice(i, 1), hashlib.sha256(line.encode())
        if state is not None:
            yield done()

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = turns.select(F.struct("conv_id").alias("conversation"), "position", line.alias("line")).repartition("conversation").sortWithinPartitions("conversation", "position")
    kind = lines.schema["conversation"].dataType.simpleString()
    return lines.select("conversation", "line").mapInArrow(digest, f"conversation {kind}, sha256 string").select("conversation.conv_id", "sha256")
