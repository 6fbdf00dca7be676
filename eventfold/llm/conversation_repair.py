"""Find faults in conversations and repair their structure at the least cost.

The roles of a sound conversation follow a grammar: nothing at all, or an optional system turn and then pairs of user
and assistant turns. A generalised LR parser reads the turns as they are. At every turn it follows all edits at once:
keep the turn, give it another role, delete it, or insert an empty turn before it. The parse stacks share their lower
parts; stacks with the same top are merged, and the cheapest one stays.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.conversations import gather_turns, in_batches

BLANKS = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

# Grammar: Chat -> nothing | Pairs | s Pairs;  Pairs -> u a | Pairs u a.
# States of its parser: 0 start, 1 after s, 2 and 6 after u, 3 and 7 after a, 4 and 5 after Pairs without and with s.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 6, (5, "u"): 6, (6, "a"): 7}
#: States in which a rule for Pairs is complete, with the number of symbols on its right side.
REDUCE = {3: 2, 7: 3}
GO_TO = {0: 4, 1: 5}
ACCEPT = {0, 4, 5}


class Stack(NamedTuple):
    """A parse stack: its top state, the stack below, and the cheapest edits that lead to it."""

    cost: int
    audit: str
    state: int
    below: Stack | None


def _shift(stack: Stack, role: str, cost: int, edit: str) -> Stack | None:
    """Push a role and apply the rules that it completes; None if the grammar has no place for it."""
    state = SHIFT.get((stack.state, role))
    if state is None:
        return None
    below = stack
    if state in REDUCE:
        for _ in range(REDUCE[state] - 1):
            below = below.below
        state = GO_TO[below.state]
    return Stack(stack.cost + cost, stack.audit + edit, state, below)


def _merge(tops: dict[int, Stack], stack: Stack | None) -> bool:
    """Keep the cheapest stack of each top state, of equal ones that with the smallest audit. True if it's the new one."""
    if stack is None or (stack.state in tops and tops[stack.state][:2] <= stack[:2]):
        return False
    tops[stack.state] = stack
    return True


def _with_inserts(tops: dict[int, Stack]) -> dict[int, Stack]:
    waiting = list(tops.values())
    while waiting:
        stack = waiting.pop()
        for role in ROLES:
            more = _shift(stack, role, INSERT, "I")
            if _merge(tops, more):
                waiting.append(more)
    return tops


@lru_cache(maxsize=1 << 14)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair and its audit: one letter per edit (Keep, Rerole, Delete, Insert), in order.

    ``roles`` has the first letter of each turn's role. ``faults`` marks turns that must go with ``-``, those that end
    within a sentence with ``+``, and others with a dot. Of equally cheap repairs the one with the smallest audit counts.
    """
    tops = _with_inserts({0: Stack(0, "", 0, None)})
    settled = []
    for role, fault in zip(roles, faults):
        after: dict[int, Stack] = {}
        for stack in tops.values():
            _merge(after, stack._replace(cost=stack.cost + DELETE, audit=stack.audit + "D"))
            if fault != "-":
                extra = UNFINISHED if fault == "+" else 0
                _merge(after, _shift(stack, role, extra, "K"))
                for other in ROLES:
                    _merge(after, _shift(stack, other, REROLE + extra, "R"))
        tops = _with_inserts(after)
        if len(tops[min(tops)].audit) > 256:
            agreed = os.path.commonprefix([stack.audit for stack in tops.values()])
            settled.append(agreed)
            tops = {state: stack._replace(audit=stack.audit[len(agreed):]) for state, stack in tops.items()}
    best = min(stack for state, stack in tops.items() if state in ACCEPT)
    return best.cost, "".join(settled) + best.audit


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns. After an optional system turn, users and assistants take turns, so their roles follow."""
    source, repaired, next_role = iter(turns), [], "user"
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(source)
        if edit == "D":
            continue
        if edit == "K" and role[0] == "s":
            repaired.append((role, text))
            continue
        repaired.append((role if edit == "K" else next_role, text))
        next_role = "assistant" if next_role == "user" else "user"
    return repaired


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` of an earlier one, ``truncated``, or none (empty)."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.rstrip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    return faults


RESULT = pa.schema([
    ("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
RESULT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "turns array<struct<role: string, text: string>>")


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Faults, least cost, audit and repaired turns of one conversation, in the order of ``RESULT``."""
    faults = find_faults(turns)
    initials = [role[:1] for role, _ in turns]
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    marks = {"blank": "-", "duplicate": "-", "truncated": "+", "": "."}
    cost, audit = cheapest_edits("".join(i or " " for i in initials), "".join(marks[f] for f in faults))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, apply_edits(turns, audit))


def _repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for conv_id, turns in zip(*batch.columns):
                turns = turns.as_py()
                found = repair([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])
                yield sum(len(text) for _, text in found[-1]), (conv_id.as_py(), *found)

    return in_batches(rows(), RESULT)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Count the faults of every conversation and repair its roles with the cheapest edits.

    Returns per conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns (the
    first of these faults counts), ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit``
    and the repaired ``turns``. Keeping a turn is free, another role costs 3, a deletion 4, an inserted empty turn 3, and
    a truncated turn that stays 3 more. Blank and duplicate turns are always deleted.

    NULL roles and texts count as empty. Turns without a number come first and open no gap; those with the same number
    are ordered by role and text. Rows without an id are left out. ``ids`` may name conversations without turns: they
    have no faults, no edits and no turns. Texts of any length stay whole. Ids must be whole numbers.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    gathered = gather_turns(turns, {"role": role, "text": text}, ids, id_column, turn_column)
    return gathered.select(F.col(id_column).cast("long").alias("id"), "turns").mapInArrow(_repair_all, RESULT_DDL)


def repair_digests(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Repair conversations and replace the repaired turns by a digest of their ``role:text`` lines."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, ids).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("turns")
