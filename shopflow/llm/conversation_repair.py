"""Damaged conversations brought back to turns of user and assistant with the fewest edits.

A sound conversation is empty or has an optional system message and then exchanges of a user's message and an
assistant's. The cheapest repair is a lightest derivation. Its items are the messages, each under one of its
possible edits, and the ends of conversations from a message on that go on soundly after a given role. A
deduction puts an edited message, or an inserted one, before such an end and yields a longer one. Items leave
the agenda in the order of their cost, then the number of messages they hold, then their edits as text. A
deduction never lowers that, so an item is final once it leaves, and the search ends with the first derivation
of the whole conversation.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of a message that stays although its end is missing

SPACE = "\x20\x09-\x0d"
NOT_BLANK = re.compile(f"[^{SPACE}]")
CUT_OFF = re.compile(f"[^.!?{SPACE}][{SPACE}]*\\Z")

# What may stand before the rest of a conversation that begins with a role ("" where it ends), and what a
# conversation may begin with.
BEFORE = {"": "a", "a": "u", "u": "as", "s": ""}
BEGINNINGS = ("", "s", "u")
ROLES = {"u": "user", "a": "assistant"}

REPAIRED_DDL = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string,"
    " messages array<struct<role: string, text: string>>"
)


def faults_of(messages: list[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: ``blank``, ``duplicate`` of an earlier one, ``truncated`` or none."""
    seen, faults = set(), []
    for message in messages:
        text = message[1]
        fault = "blank" if not NOT_BLANK.search(text) else "duplicate" if message in seen else "truncated" if CUT_OFF.search(text) else ""
        seen.add(message)
        faults.append(fault)
    return faults


def edits_of(role: str, fault: str) -> list[tuple[int, str, str]]:
    """``(cost, edit, new initial)`` of what can be done with a message; a deleted one has no initial."""
    edits = [(COSTS[DELETE], DELETE, "")]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        edits.append((COSTS[KEEP] + extra, KEEP, role[:1]))
        edits += [(COSTS[REROLE] + extra, REROLE, initial) for initial in ROLES if initial != role[:1]]
    return edits


def lightest_repair(roles: list[str], faults: list[str]) -> tuple[int, list[tuple[str, str]]]:
    """The cost of the cheapest repair and its edits in order, as ``(edit, initial)``.

    Of equally cheap repairs, the one whose edits come first as text.
    """
    messages = [edits_of(role, fault) for role, fault in zip(roles, faults, strict=True)]
    # An item is what follows a number of messages from the end: (messages held, initial it begins with).
    agenda: list[tuple[int, int, str, str, str]] = [(0, 0, "", "", "")]  # cost, held, edits, initials, begins with
    final = set()
    while True:
        cost, held, edits, initials, begins = heapq.heappop(agenda)
        if (held, begins) in final:
            continue
        final.add((held, begins))
        if held == len(messages) and begins in BEGINNINGS:
            return cost, list(zip(edits, initials, strict=True))
        for initial in BEFORE[begins]:
            if initial in ROLES:
                heapq.heappush(agenda, (cost + COSTS[INSERT], held, INSERT + edits, initial + initials, initial))
        if held < len(messages):
            for extra, edit, initial in messages[-1 - held]:
                if not initial and edit == DELETE:
                    heapq.heappush(agenda, (cost + extra, held + 1, edit + edits, "-" + initials, begins))
                elif initial and initial in BEFORE[begins]:
                    heapq.heappush(agenda, (cost + extra, held + 1, edit + edits, initial + initials, initial))


def repair(messages: list[tuple[int | None, str, str]]) -> dict:
    """Report and repaired messages of one conversation from its ``(turn, role, text)`` in order."""
    turns = {turn for turn, _, _ in messages if turn is not None}
    roles = [role for _, role, _ in messages]
    faults = faults_of([(role, text) for _, role, text in messages])
    cost, edits = lightest_repair(roles, faults)
    given, repaired = iter(messages), []
    for edit, initial in edits:
        role, text = ("", "") if edit == INSERT else next(given)[1:]
        if edit != DELETE:
            repaired.append({"role": role if edit == KEEP else ROLES[initial], "text": text})
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(one[:1] + other[:1] not in ("su", "ua", "au") for one, other in zip(roles, roles[1:])),
        "cost": cost,
        "audit": "".join(edit for edit, _ in edits),
        "messages": repaired,
    }


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (``conv_id, turn, role, text``): its faults and its repair.

    Messages are taken by turn, those without one first; equal turns go by role, then text. ``gaps`` counts
    missing turns, ``illegal`` the neighbours whose roles do not follow each other. ``blank``, ``duplicate``
    and ``truncated`` count messages by their first fault. ``audit`` has one letter per edit: keep, rerole,
    delete, insert. A null role or text counts as empty. Rows without ``conv_id`` are one conversation. An
    empty table gives no rows, and other columns are not looked at. A conversation is repaired in one task,
    as its edits and its messages are one row.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [repair([(m["turn"], m["role"], m["text"]) for m in found]) for found in frame["found"]]
            yield pd.DataFrame(rows, columns=["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages"]).assign(conv_id=frame["conv_id"].to_numpy())

    message = F.struct(F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    found = messages.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("found"))
    return found.mapInPandas(search, REPAIRED_DDL)
