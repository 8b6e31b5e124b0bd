"""Conversation repair against trying all edits, on chat turns made up for the tests."""

from __future__ import annotations

import functools
import itertools
import random
import re

import pytest

from vigil.llm import conversations
from vigil.llm.conversations import Derivation, apply_repairs, plan_repairs, repair_conversations

ROWS = "conv_id long, turn long, role string, text string, audit string"
SOUND = re.compile(r"(s?(ua)+)?")


@functools.cache
def all_ways(marks: str) -> tuple[int, str]:
    """The cheapest edits, found by trying every way with an insertion in each place and two at the end."""
    best = (10**9, "")
    one = {m: [("D", 2, "")] if m == "x" else [("D", 2, ""), *((("K", 0, r) if r == m.lower() else ("R", 1, r)) for r in {"u", "a", m.lower()} - ({"s"} - {m.lower()}))] for m in set(marks)}
    put = [("", 0, ""), ("I", 5, "u"), ("I", 5, "a"), ("II", 10, "ua"), ("II", 10, "au")]
    for ways in itertools.product(*[one[m] for m in marks]):
        cut = sum(5 for m, (letter, _, _) in zip(marks, ways) if m.isupper() and letter != "D")
        for more in itertools.product(*[put[:3]] * len(marks), put):
            roles = more[0][2] + "".join(w[2] + p[2] for w, p in zip(ways, more[1:]))
            if SOUND.fullmatch(roles):
                cost = cut + sum(x[1] for x in (*ways, *more))
                best = min(best, (cost, more[0][0] + "".join(w[0] + p[0] for w, p in zip(ways, more[1:]))))
    return best


@pytest.mark.parametrize("block", [256, 1, 2])
def test_derivation_is_the_cheapest_of_all_ways(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    known: dict = {}
    for n in range(4):
        for marks in itertools.product("suaoUAx", repeat=n):
            found = Derivation(known)
            for m in marks:
                found.add(m)
            assert found.result() == all_ways("".join(marks)), marks


def test_blocks_do_not_change_the_result(monkeypatch):
    r = random.Random(1)
    for n in (5, 40, 300):
        marks, results = r.choices("uauauasoUAx", k=n), []
        for block in (10_000, 7, 64):
            monkeypatch.setattr(conversations, "BLOCK", block)
            found = Derivation({})
            for m in marks:
                found.add(m)
            results.append(found.result())
        assert results[0] == results[1] == results[2]


def test_repaired_messages_are_sound_and_follow_the_plan(spark):
    r = random.Random(4)
    texts = ["Hello.", "Well?", "cut off", "", None, " \n", "Yes!", "Long \n answer. \n"]
    rows = [(c, r.choice([None, *range(8)]), r.choice(["user", "assistant", "system", "tool", None]), r.choice(texts), "x") for c in range(80) for _ in range(r.randint(1, 9))]
    rows += [(None, 1, "user", "No id.", None)]
    plans, messages = repair_conversations(spark.createDataFrame(rows, ROWS))
    plans = {p["conv_id"]: p for p in plans.collect()}
    assert set(plans) == {row[0] for row in rows}
    left: dict = {}
    for m in messages.collect():
        left.setdefault(m["conv_id"], []).append(m)
    for conv, plan in plans.items():
        kept = sorted(left.get(conv, []), key=lambda m: m["place"])
        mine = [row for row in rows if row[0] == conv]
        assert SOUND.fullmatch("".join(m["role"][0] for m in kept))
        assert "".join(m["edit"] for m in kept) == plan["audit"].replace("D", "")
        assert len(plan["audit"].replace("I", "")) == len(mine)
        turns = {row[1] for row in mine} - {None}
        assert plan["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert plan["blank"] == sum(not (row[3] or "").strip() for row in mine)
        assert plan["duplicate"] == sum(bool((row[3] or "").strip()) for row in mine) - len({(row[2], row[3]) for row in mine if (row[3] or "").strip()})
        assert all(m["text"] == "" and m["turn"] is None for m in kept if m["edit"] == "I")


def test_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    plans = plan_repairs(empty)
    assert plans.count() == 0 and apply_repairs(empty, plans).count() == 0
