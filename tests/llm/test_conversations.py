"""Conversation repair on made-up turns, against a search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from repopulse.llm import conversations

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
#: Inserted turns that a shortest repair of so few turns can need.
MOST_INSERTED = 3


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, faults = set(), []
    for role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else None if stripped[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    return faults


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Least cost, then least edit string, over all sequences of edits; and the repaired turns."""
    faults, found = faults_of(turns), []

    def search(at: int, inserted: int, cost: int, edits: str, kept: list[str]):
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(k[:1] for k in kept)):
            found.append((cost, edits, kept))
        if inserted < MOST_INSERTED:
            for role in ("user", "assistant"):
                search(at, inserted + 1, cost + 2, edits + "I", [*kept, f"{role}:"])
        if at == len(turns):
            return
        (role, text), fault = turns[at], faults[at]
        search(at + 1, inserted, cost + 3, edits + "D", kept)
        if fault in ("blank", "duplicate"):
            return
        extra = fault == "truncated"
        search(at + 1, inserted, cost + extra, edits + "K", [*kept, f"{role}:{text}"])
        for new in ("user", "assistant"):
            search(at + 1, inserted, cost + 2 + extra, edits + "R", [*kept, f"{new}:{text}"])

    search(0, 0, 0, "", [])
    return min(found, key=lambda f: f[:2])


@pytest.fixture(scope="module")
def cases() -> list[list[tuple[str, str]]]:
    rng = random.Random(3)
    texts = ["Fine.", "Really?", "broken off", " \n", "", "Other!  ", "é,"]
    every_order = [[(ROLES[r], f"{i}.") for i, r in enumerate(roles)] for n in (1, 2, 3) for roles in product("suax", repeat=n)]
    return every_order + [[(ROLES[rng.choice("suaax")], rng.choice(texts)) for _ in range(4)] for _ in range(60)]


def test_repair_is_the_cheapest(spark, cases):
    # Turn numbers leave one out after the first turn.
    rows = [(c, i + (i > 0), role, text, "x") for c, turns in enumerate(cases) for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string").repartition(4)
    found = {r["conv_id"]: r for r in conversations.audit_conversations(turns).collect()}
    assert len(found) == len(cases)
    for c, case in enumerate(cases):
        cost, edits, kept = cheapest(case)
        r, faults = found[c], faults_of(case)
        assert (r["cost"], r["audit"]) == (cost, edits), case
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
        assert [r["blank"], r["duplicate"], r["truncated"]] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (len(case) > 1)
        assert r["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(case, case[1:]))


def test_rows_of_the_repair_and_odd_turns(spark):
    rows = [
        (1, 2, "assistant", "Yes."), (1, 1, "user", "Well?"), (1, 1, "user", "Well?"), (1, 1, "user", "Well?"),
        (2, None, None, "Hi."), (2, 0, "assistant", None), (None, 5, "user", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = sorted(map(tuple, conversations.repair_conversations(turns).collect()), key=lambda r: (str(r[0]), r[-1]))
    assert [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in found] == [
        (1, 1, "user", "Well?", "Keep", None), (1, 1, "user", "Well?", "Delete", "duplicate"),
        (1, 1, "user", "Well?", "Delete", "duplicate"), (1, 2, "assistant", "Yes.", "Keep", None),
        (2, None, "", "Hi.", "Delete", None), (2, 0, "assistant", "", "Delete", "blank"),
        (None, 5, "user", "Alone.", "Keep", None), (None, None, "assistant", "", "Insert", None),
    ]
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_passes_in_many_batches(spark):
    turns = spark.range(60_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text"
    ).where("turn != 30001")
    report = conversations.audit_conversations(turns).first()
    assert (report["gaps"], report["illegal"], report["cost"]) == (1, 1, 2)
    assert report["audit"] == "K" * 30001 + "I" + "K" * 29998
