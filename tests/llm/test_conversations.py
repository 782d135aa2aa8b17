"""Repair of conversations against a search of all edits, on made-up messages."""

import hashlib
import heapq
import random
import re

import pytest

from strata.llm import conversations
from strata.llm.conversations import Repair, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, at int"
SOUND = re.compile("(s?(ua)+)?")


def cheapest(messages):
    """Cheapest edits (cost, initials), by visiting all states in the order of cost and initials."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        tail = roles if len(roles) < 2 else roles[-1] + "+"
        if (at, tail) in seen:
            continue
        seen.add((at, tail))
        if at == len(messages) and SOUND.fullmatch(roles):
            return cost, edits
        steps = [("I", 3, at, r) for r in "ua"]
        if at < len(messages):
            role, fault = messages[at]
            steps.append(("D", 4, at + 1, ""))
            if fault in (0, 3):
                steps += [("K", fault, at + 1, role), *(("R", 3 + fault, at + 1, r) for r in "ua")]
        for initial, more, then, role in steps:
            # A beginning of a sound conversation has no other form.
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + more, edits + initial, then, roles + role))


@pytest.mark.parametrize("stretch", [3, 48])
def test_edits_are_the_cheapest_and_first(monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    pick = random.Random(stretch)
    for _ in range(400):
        messages = [(pick.choice("ssuuuaaa x"), pick.choice((0, 0, 0, 1, 2, 3))) for _ in range(pick.randint(0, 9))]
        repair = Repair()
        for message in messages:
            repair.add(message)
        assert repair.finish() == cheapest(messages), messages


def test_repair_of_stored_conversations(spark):
    # Made-up chats; one column has the name of a result.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "So it"), (2, 4, "assistant", " \t"),
        (3, None, "assistant", "Yes."), (3, 5, "user", "Why?"), (3, 5, "user", "Why?"), (3, 6, "assistant", "Because."),
        (4, 1, None, None), (None, 1, "user", "Who?"), (5, 1, "", "No role."),
    ]
    messages = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(messages, ["at"]).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Hi!\nassistant:Hello."))
    assert tuple(found[2])[1:] == (2, 1, 0, 1, 2, 10, "KIKKD", sha("user:One?\nassistant:\nuser:Two?\nassistant:So it"))
    assert tuple(found[3])[1:] == (0, 0, 1, 0, 1, 7, "IKKDK", sha("user:\nassistant:Yes.\nuser:Why?\nassistant:Because."))
    assert tuple(found[4])[1:] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert tuple(found[None])[1:] == (0, 0, 0, 0, 0, 3, "KI", sha("user:Who?\nassistant:"))
    assert found[5].audit == "D" and len(found) == 6


def test_a_long_conversation(spark):
    rows = spark.range(5000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = repair_conversations(rows.where("turn % 100 <> 50")).first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (50, 50, 150, 5000)
    assert repair_conversations(rows.limit(0)).count() == 0
