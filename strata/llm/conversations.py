"""Repairs conversations whose turns are missing, repeated, blank, cut off or in the wrong role.

A sound conversation has an optional system message, then user and assistant in
turn, and ends with the assistant.  The cheapest edits that make one sound are
found by iterative-deepening A*: a depth-first search tries edits in the order
of their initials (Delete, Insert, Keep, Rerole) within a cost bound that grows
until a path gets through.  States that failed are remembered with the least
cost that they still need, so no later search enters them in vain.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
SPACE = r"\x20\x09-\x0D"
# What is wrong with a message; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Where a conversation stands: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The message that is due next, where a role is given or a message inserted.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Longer conversations are searched in stretches of so many messages.
STRETCH = 48


class Search:
    """The cheapest edits of some messages (role initial, fault) that lead to one of the given states."""

    def __init__(self, messages: Sequence[tuple[str, int]], goals: Sequence[int]):
        self.messages, self.goals = messages, goals
        self.least = [0] * (len(messages) + 1)
        for i in range(len(messages) - 1, -1, -1):
            fault = messages[i][1]
            self.least[i] = self.least[i + 1] + (DELETE if fault in (BLANK, DUPLICATE) else CUT_OFF if fault else 0)
        self.failed: dict[tuple[int, int], int] = {}

    def _needed(self, at: int, state: int) -> int:
        return self.failed.get((at, state), self.least[at])

    def _edits(self, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """(initial, cost, next message, next state), by initial."""
        due = DUE[state]
        if at == len(self.messages):
            yield "I", INSERT, at, due
            return
        role, fault = self.messages[at]
        yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, due
        if fault in (SOUND, TRUNCATED):
            extra = CUT_OFF if fault else 0
            if (state, role) in AFTER:
                yield "K", extra, at + 1, AFTER[state, role]
            yield "R", REROLE + extra, at + 1, due

    def _within(self, at: int, state: int, left: int) -> str | None:
        """Initials of the first path that costs no more than ``left``."""
        if at == len(self.messages) and state in self.goals:
            return ""
        needed = None
        for initial, cost, then, to in self._edits(at, state):
            if cost + self._needed(then, to) <= left:
                rest = self._within(then, to, left - cost)
                if rest is not None:
                    return initial + rest
            total = cost + self._needed(then, to)
            needed = total if needed is None else min(needed, total)
        self.failed[at, state] = max(needed, self._needed(at, state))
        return None

    def cheapest(self, state: int) -> tuple[int, str]:
        """Cost and initials; of equal costs the first initials in ASCII order."""
        while True:
            bound = self._needed(0, state)
            found = self._within(0, state, bound)
            if found is not None:
                return bound, found


class Repair:
    """Finds the edits of one conversation while its messages pass by.

    After each stretch, the cheapest edits that lead to each state are kept.
    Costs follow from the initials, so of two equally cheap beginnings the
    first in ASCII order stays first whatever comes after.
    """

    def __init__(self):
        self.best: dict[int, tuple[int, str]] = {START: (0, "")}
        self.waiting: list[tuple[str, int]] = []

    def add(self, message: tuple[str, int]) -> None:
        if len(self.waiting) == STRETCH:
            self.best = {goal: found for goal in range(4) if (found := self._search((goal,)))}
            self.waiting = []
        self.waiting.append(message)

    def _can_reach(self, state: int, goal: int) -> bool:
        if goal == SYSTEM:
            kept = any(role == "s" and fault in (SOUND, TRUNCATED) for role, fault in self.waiting)
            return state == SYSTEM or (state == START and kept)
        return goal != START or state == START

    def _search(self, goals: Sequence[int]) -> tuple[int, str] | None:
        search, found = Search(self.waiting, goals), []
        for state, (cost, initials) in self.best.items():
            if any(self._can_reach(state, goal) for goal in goals):
                more, then = search.cheapest(state)
                found.append((cost + more, initials + then))
        return min(found, default=None)

    def finish(self) -> tuple[int, str]:
        return self._search(ENDS)


def _plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Faults and cheapest edits of conversations, from messages in order."""
    current, row, repair = None, None, None
    for batch in batches:
        done = []
        for conv, turn, known, initial, fault in zip(*(batch[c] for c in ("conv", "turn", "known", "initial", "fault"))):
            if conv != current:
                if row:
                    done.append((*row[:6], *repair.finish()))
                current, repair = conv, Repair()
                # conversation, gaps, blank, duplicate, truncated, illegal neighbours, last role, last turn
                row = [conv, 0, 0, 0, 0, 0, None, None]
            if known:
                row[1] += max(0, turn - row[7] - 1) if row[7] is not None else 0
                row[7] = turn
            if fault:
                row[1 + fault] += 1
            if row[6] is not None and row[6] + initial not in ("su", "ua", "au"):
                row[5] += 1
            row[6] = initial
            repair.add((initial, fault))
        yield pd.DataFrame(done, columns=PLAN_COLUMNS)
    if row:
        yield pd.DataFrame([(*row[:6], *repair.finish())], columns=PLAN_COLUMNS)


PLAN_COLUMNS = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
PLAN_SCHEMA = "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class _Repaired:
    """Applies edits to passing messages and digests the repaired conversation."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.digest, self.first = audit, 0, START, hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        self.digest.update(("" if self.first else "\n").encode() + f"{role}:{text}".encode("utf-8", "replace"))
        self.first = False

    def _insert(self) -> None:
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.state = DUE[self.state]
            self._write(ROLE[self.state], "")
            self.at += 1

    def add(self, role: str, text: str) -> None:
        self._insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = AFTER[self.state, role[:1]]
            self._write(role, text)
        elif edit == "R":
            self.state = DUE[self.state]
            self._write(ROLE[self.state], text)

    def finish(self) -> str:
        self._insert()
        return self.digest.hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of repaired conversations, from their edits followed by their messages."""
    current, repaired = None, None
    for batch in batches:
        done = []
        for conv, audit, role, text in zip(*(batch[c] for c in ("conv", "audit", "role", "text"))):
            if audit is not None:
                if repaired:
                    done.append((current, repaired.finish()))
                current, repaired = conv, _Repaired(audit)
            else:
                repaired.add(role, text)
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
    if repaired:
        yield pd.DataFrame([(current, repaired.finish())], columns=["conv", "repaired_sha256"])


def faults(messages: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add ``fault``: blank, a duplicate of an earlier message, truncated, or 0 for none."""
    same = Window.partitionBy("conv", F.sha2(F.to_json(F.struct("role", "text")), 256)).orderBy(*order)
    return messages.withColumn(
        "fault",
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED)
        .otherwise(SOUND))


def repair_conversations(messages: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Faults of every conversation, the cheapest edits that mend it, and a digest of the result.

    ``messages`` has conv_id, turn, role and text, null ones count as one space;
    null turns come first.  ``ties`` names columns that order messages of one
    turn.  Messages without a conversation form one.  Keeping a message costs
    nothing, giving it another role 3, deleting it 4, inserting an empty one 3,
    and leaving one cut off 3; blank and repeated messages must go.

    The messages of one conversation pass through one task in order, as its
    digest needs; memory holds a stretch of them and a letter for each.
    """
    rows = messages.select(
        F.to_json(F.struct("conv_id")).alias("conv"), F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
        F.col("turn").isNotNull().alias("known"),
        *(F.col(c).alias(f"tie_{i}") for i, c in enumerate(ties)),
        *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["known", "turn", *(f"tie_{i}" for i in range(len(ties))), "role", "text"]
    marked = faults(rows, [F.col(c) for c in order])
    # The texts stay behind: a digest orders what nothing else does.
    light = [*order[:-1], "rest"]
    in_order = (
        marked.withColumn("initial", F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1)))
        .withColumn("rest", F.xxhash64("text"))
        .select("conv", *light, "initial", "fault")
        .repartition("conv").sortWithinPartitions("conv", *light))
    plans = stored(in_order.mapInPandas(_plans, PLAN_SCHEMA), "conversation-plans")
    texts = rows.withColumn("rest", F.xxhash64("text")).withColumn("audit", F.lit(None).cast("string"))
    both = plans.select("conv", "audit").unionByName(texts, allowMissingColumns=True)
    digests = (
        both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *light)
        .select("conv", "audit", "role", "text").mapInPandas(_digests, "conv string, repaired_sha256 string"))
    id_type = messages.select("conv_id").schema.simpleString().removeprefix("struct<").removesuffix(">")
    return plans.join(digests, "conv").select(
        F.from_json("conv", id_type.replace(":", " ", 1)).getField("conv_id").alias("conv_id"),
        *PLAN_COLUMNS[1:], "repaired_sha256")
