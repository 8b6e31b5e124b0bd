"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system message and then pairs of a user's and an assistant's
message.  Each row can be kept, given another role or deleted, and empty messages can be
inserted.  The cheapest way is found as a lightest derivation: an item says how many rows are done and
which role came last, a deduction does one more row, and an agenda pops items by cost and edits
until the goal comes out.  Each deduction costs nothing or more and lengthens the edits, so the first
way to reach an item is its best.

Only one letter for each row takes part in that, not the texts.  A long conversation passes in blocks of
rows: the best way to each role at the end of a block begins the next one.  The texts then pass
once, sorted, beside the edits, so memory does not grow with them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import saved

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5  # costs; CUT for a message that stays though its end is missing
#: Rows that are derived at a time, and results that a task remembers.
BLOCK, REMEMBERED = 256, 100_000

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: Role that came last, role that comes next -> role that has come last then; "" is the beginning.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
#: What must still be inserted at the end after each role, and its cost.
CLOSE = {"": "", "s": "II", "u": "I", "a": ""}
GOAL = "goal"

PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _deductions(last: str, mark: str) -> list[tuple[str, int, str]]:
    """(edits, cost, role that has come last then) of all ways to do a row.

    ``mark`` is the first letter of the row's role, in upper case if its end is missing, or x if the
    row must go.  An insertion belongs to the row that follows it.
    """
    out = [("D", DELETE, last)]
    if mark == "x":
        return out
    cut = CUT if mark.isupper() else 0
    for before in ("", "u", "a"):
        at = NEXT.get((last, before)) if before else last
        for role in "sua":
            if at is None or (at, role) not in NEXT or (role == "s" and mark.lower() != "s"):
                continue
            letter, cost = ("K", KEEP) if role == mark.lower() else ("R", REROLE)
            out.append(("I" * bool(before) + letter, cost + cut + INSERT * bool(before), role))
    return out


DEDUCTIONS = {(last, mark): _deductions(last, mark) for last in CLOSE for mark in "suaoSUAOx"}


def lightest(marks: str, begun: tuple[tuple[str, int, str], ...], ends: bool) -> dict[str, tuple[int, str]]:
    """Least (cost, edits) to do all rows of ``marks``, for each role that can come last.

    ``begun`` has (role that came last, cost, edits) of the ways to begin.  If the conversation
    ``ends`` here, the result is that of GOAL alone.
    """
    agenda = [(cost, 0, edits, last) for last, cost, edits in begun]
    heapq.heapify(agenda)
    found: dict[tuple[int, str], tuple[int, str]] = {}
    while agenda:
        cost, at, edits, last = heapq.heappop(agenda)
        if (at, last) in found:
            continue
        found[at, last] = (cost, edits)
        if last == GOAL:
            return {GOAL: (cost, edits)}
        if at < len(marks):
            for more, price, role in DEDUCTIONS[last, marks[at]]:
                if (at + 1, role) not in found:
                    heapq.heappush(agenda, (cost + price, at + 1, edits + more, role))
        elif ends:
            heapq.heappush(agenda, (cost + INSERT * len(CLOSE[last]), at + 1, edits + CLOSE[last], GOAL))
    return {last: best for (at, last), best in found.items() if at == len(marks)}


class Derivation:
    """The lightest derivation of one conversation, whose rows come in any number of blocks.

    The edits so far of the roles at a block's end are never the beginning of each other, as
    each ends with a row.  So one letter for their place in order stands for them in the next block.
    """

    def __init__(self, known: dict) -> None:
        self.known, self.marks, self.begun, self.blocks = known, [], (("", 0, "a"),), []

    def _block(self, ends: bool) -> dict[str, tuple[int, str]]:
        key = "".join(self.marks), self.begun, ends
        if key not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[key] = lightest(*key)
        self.marks = []
        return self.known[key]

    def add(self, mark: str) -> None:
        if len(self.marks) == BLOCK:
            best = self._block(False)
            order = sorted(best, key=lambda last: best[last][1])
            self.blocks.append([best[last][1] for last in order])
            self.begun = tuple((last, best[last][0], chr(ord("a") + at)) for at, last in enumerate(order))
        self.marks.append(mark)

    def result(self) -> tuple[int, str]:
        cost, edits = self._block(True)[GOAL]
        pieces = [edits[1:]]
        for block in reversed(self.blocks):
            edits = block[ord(edits[0]) - ord("a")]
            pieces.append(edits[1:])
        return cost, "".join(reversed(pieces))


def _in_order(df: DataFrame, *first: str) -> DataFrame:
    """Rows by conversation and turn, rows without a turn first; those of one turn by role and text."""
    return df.sortWithinPartitions("conv_id", *first, "turn", "role", "digest")


def plan_repairs(rows: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``rows`` (conv_id, turn, role, text) and the least repair.

    ``gaps`` counts the turns missing between the first and the last one; ``blank``, ``duplicate`` and
    ``truncated`` count rows by their first fault: no text, the role and text of an earlier row, no
    stop at the end.  ``illegal`` counts neighbours whose roles cannot follow each other.  ``audit`` has a
    letter for each edit in order: Keep, Rerole, Delete, Insert; of equally cheap ones the first in
    ASCII order.

    A null text is blank.  A role counts by its first letter; one that is neither s, u nor a, null included,
    cannot stay.  Rows of one turn are ordered by role and text.  Rows without a conv_id are one conversation.
    Other columns are ignored.
    """
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.lit(1))
    role = F.coalesce("role", F.lit(""))
    signs = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(F.coalesce("text", F.lit(""))).alias("digest"), end.alias("end"))
    seen = F.expr("row_number() over (partition by conv_id, role, digest order by turn) > 1")
    fault = F.when(F.col("end") == "", "blank").when(seen, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    # All of a conversation's rows are in one partition now, so the window needs no further shuffle.
    signs = signs.repartition("conv_id").withColumn("fault", fault)
    signs = _in_order(signs).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    conv_id = rows.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        out: list[tuple] = []
        conv, begun = None, False

        def close() -> None:
            missing = high - low + 1 - turns if turns else 0
            cost, audit = derivation.result()
            out.append((conv, missing, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit))

        def flushed() -> pa.RecordBatch:
            names = ["conv_id", *(field.split()[0] for field in PLAN.split(", "))]
            kinds = [kind, *[pa.int64()] * 6, pa.string()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * len(names), kinds)], names)
            out.clear()
            return batch

        for batch in batches:
            kind = batch["conv_id"].type
            for key, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if not begun or key != conv:
                    if begun:
                        close()
                    conv, begun, derivation = key, True, Derivation(known)
                    counts, illegal, turns, low, high, before = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, 0, 0, None, None, None
                if turn is not None and turn != high:
                    low, high, turns = turn if low is None else low, turn, turns + 1
                counts[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                mark = initial if initial in ROLES else "o"
                derivation.add("x" if fault in ("blank", "duplicate") else mark.upper() if fault else mark)
            yield flushed()
        if begun:
            close()
            yield flushed()

    return signs.mapInArrow(plan, f"conv_id {conv_id}, {PLAN}")


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place, turn, role, text and edit of every message left.

    ``plans`` come from :func:`plan_repairs` over the same ``rows``.  ``place`` counts from 0; inserted messages
    have an empty text and no turn.  A conversation's messages come in order and next to each other.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    messages = rows.select("conv_id", F.lit(None).cast("string").alias("audit"), F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text).alias("digest"), text.alias("text"))
    none = F.lit(None).cast("string")
    heads = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("digest"), none.alias("text"))
    both = heads.union(messages).repartition("conv_id").withColumn("is_message", F.col("audit").isNull())
    both = _in_order(both, "is_message").select("conv_id", "audit", "turn", "role", "text")
    conv_id = rows.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, place, last = None, "", 0, 0, ""
        out: list[tuple] = []

        def put(turn: int | None, role: str, text: str, letter: str) -> None:
            nonlocal place, last
            out.append((conv, place, turn, role, text, letter))
            place, last = place + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == "I":
                put(None, "assistant" if last == "u" else "user", "", "I")
                at += 1

        for batch in batches:
            kind = batch["conv_id"].type
            for key, plan, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    insert()
                    conv, audit, at, place, last = key, plan, 0, 0, ""
                    continue
                insert()
                letter = audit[at]
                at += 1
                if letter == "R":
                    role = "assistant" if last == "u" else "user"
                if letter != "D":
                    put(turn, role, text, letter)
            yield flushed(out, kind)
        if conv is not None or audit:
            insert()
            yield flushed(out, kind)

    def flushed(out: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        names, kinds = ["conv_id", "place", "turn", "role", "text", "edit"], [kind, pa.int64(), pa.int64(), *[pa.string()] * 3]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [[]] * 6, kinds)], names)
        out.clear()
        return batch

    return both.mapInArrow(edit, f"conv_id {conv_id}, place long, turn long, role string, text string, edit string")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plan for each conversation and the repaired messages, see the two functions above."""
    plans = saved(plan_repairs(rows), "repair-plans")
    return plans, apply_repairs(rows, plans)
