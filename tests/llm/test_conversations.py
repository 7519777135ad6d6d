"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from feedrelay.llm import conversations as C
from tests.llm.helpers import with_clashing_columns

TURNS = "conv_id bigint, turn bigint, role string, text string"
LEGAL = re.compile(r"(s?(ua)+)?")


def expected(turns):
    """The summary of one conversation, from a search of its edits by cost and then by their initials."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", hashlib.md5((t[2] or "").encode()).digest()))
    faults, seen = [], set()
    for _, role, text in turns:
        said = (text or "").strip(" \t\n\r\x0b\x0c")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    heap, visited = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, kept = heapq.heappop(heap)
        if at == len(turns) and LEGAL.fullmatch(roles):
            break
        if not re.fullmatch(r"s?(ua)*u?", roles) or (at, roles[-1:]) in visited:
            continue
        visited.add((at, roles[-1:]))  # what comes later here costs more or comes later in the alphabet
        names = {"u": "user", "a": "assistant"}
        options = [(3, "I", 0, r, f"{names[r]}:") for r in "ua"]
        if at < len(turns):
            _, role, text = turns[at]
            extra = 3 * (faults[at] == "truncated")
            options.append((4, "D", 1, "", None))
            if faults[at] not in ("blank", "duplicate"):
                if role in ("system", "user", "assistant"):
                    options.append((extra, "K", 1, role[0], f"{role}:{text}"))
                options += [(3 + extra, "R", 1, r, f"{names[r]}:{text}") for r in "ua"]
        for price, initial, step, role, line in options:
            heapq.heappush(heap, (cost + price, audit + initial, at + step, roles + role, kept + ((line,) if line else ())))
    numbers = [t[0] for t in turns if t[0] is not None]
    pairs = zip(turns, turns[1:])
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum((a[1] or " ")[0] + (b[1] or " ")[0] not in ("su", "ua", "au") for a, b in pairs), cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    stories = {}
    for conv_id in range(150):
        texts = ["Yes.", "No!", "and then", " \t", "", None, "Why?\n"]
        roles = ["user", "assistant", "user", "assistant", "system", "tool", None] if conv_id % 3 == 0 else ["user", "assistant", "system"]
        stories[conv_id] = [(rng.choice([None, *range(7)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 5))]
    rows = [(conv_id, *turn) for conv_id, turns in stories.items() for turn in turns]
    rng.shuffle(rows)
    turns = with_clashing_columns(spark.createDataFrame(rows, TURNS), "edit", "fault", "whole", "digest", "times")
    found = {row.conv_id: tuple(row)[1:] for row in C.repair_summary(turns).collect()}
    assert found == {conv_id: expected(turns) for conv_id, turns in stories.items()}


def test_long_conversation_in_many_batches(spark):
    n = 30_000
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, IF(id = 9, '', '.')) AS text")
    row = C.repair_summary(turns.where("turn != 100")).first()
    said = [f"{'user' if k % 2 == 0 else 'assistant'}:" + ("" if k == 100 else f"Turn {k}{'' if k == 9 else '.'}") for k in range(n)]
    assert (row.gaps, row.truncated, row.illegal, row.cost) == (1, 1, 1, 6)
    assert row.audit == "K" * 100 + "I" + "K" * (n - 101)
    assert row.repaired_sha256 == hashlib.sha256("\n".join(said).encode()).hexdigest()


def test_repaired_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(None, 0, "user", "Hello."), (None, 1, "user", "Hi."), (1 << 60, 0, "user", "Bye."), ((1 << 60) + 1, 0, None, None)], TURNS)
    rows = {(r.conv_id, r.turn, r.role, r.text, r.edit) for r in C.repair(turns).collect()}
    assert {(1 << 60, 0, "user", "Bye.", "delete"), ((1 << 60) + 1, 0, None, None, "delete")} - rows in (set(), {(1 << 60, 0, "user", "Bye.", "delete")})
    assert {(None, 0, "user", "Hello.", "keep"), (None, 1, "assistant", "Hi.", "rerole")} <= rows
    assert C.repair_summary(turns.limit(0)).collect() == []


@pytest.mark.parametrize("n", [0, 1, 3, 4, 8, 29])
def test_backpointers_come_back_in_reverse(n):
    stack = C.Backpointers(block=2)
    for k in range(n):
        stack.push(k)
    assert [stack.pop() for _ in range(n // 2)] == list(range(n))[::-1][:n // 2]
    for k in range(5):
        stack.push(k)
    assert [stack.pop() for _ in range(5 + n - n // 2)] == [4, 3, 2, 1, 0] + list(range(n - n // 2))[::-1]
