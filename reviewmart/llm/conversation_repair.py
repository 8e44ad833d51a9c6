"""Repairs the structure of conversations with the cheapest edits.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn. Turns without visible text and turns that repeat an earlier one
have to go; turns that end in the middle of a sentence cost extra as long as
they stay. Besides being kept, a turn can be deleted or given the role user or
assistant, and an empty turn can be inserted anywhere.

The edits are found by iterative-deepening A*: a depth-first search tries edits
in the order of their letters (D, I, K, R) and turns back where the costs so far
and a lower bound of the rest exceed the limit; then the limit rises to the
least sum that exceeded it. States that failed are remembered with the lower
bound they proved, so no state is searched twice with the same means. The first
whole conversation found has the lowest costs and, among equals, the first
letters in the alphabet. The search works on a pattern of one letter a turn, and
each pattern is searched once.

NULL texts and roles count as empty; an empty or unknown role fits nowhere.
Turns without a number come first; turns with one number are ordered by role and
text. Rows without a conversation id form one conversation. An empty table gives
no rows unless conversations are asked for; other columns are ignored. A
conversation is one training text and has to fit in a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_ids import REMEMBERED_WORDS, Remembered

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_LAST_VISIBLE = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_ROLES = {"u": "user", "a": "assistant"}
# A turn that has to go, and one whose role fits nowhere.
_GONE, _OTHER = "x", "o"
# What may follow: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {
    _START: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _ASSISTANT},
    _ASSISTANT: {"u": _USER},
}
_WHOLE = (_START, _ASSISTANT)


def _moves(pattern: str, at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
    """Edits possible in a state, in the order of their letters: letter, cost and the state they lead to."""
    role = "a" if state == _USER else "u"
    following = _FOLLOWS[state][role]
    turn = pattern[at] if at < len(pattern) else None
    if turn:
        yield "D", DELETE, (at + 1, state)
    yield "I", INSERT, (at, following)
    if turn and turn != _GONE:
        extra = TRUNCATED if turn.isupper() else 0
        kept = _FOLLOWS[state].get(turn.lower())
        if kept is not None:
            yield "K", extra, (at + 1, kept)
        yield "R", REROLE + extra, (at + 1, following)


_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}


def _least_costs(pattern: str) -> list[int]:
    """For each place, a lower bound of what the turns from there on cost.

    Each turn costs something by itself, and so does a pair of neighbours whose
    roles don't fit; pairs count where they don't overlap.
    """
    least, alone, following = [0] * (len(pattern) + 1), {}, None
    for at in reversed(range(len(pattern))):
        turn = pattern[at]
        extra = TRUNCATED if turn.isupper() else 0
        alone[at] = DELETE if turn == _GONE else min(DELETE, extra + (REROLE if turn.lower() == _OTHER else 0))
        least[at] = alone[at] + least[at + 1]
        if turn == _GONE:
            continue
        if following is not None and _OTHER not in (turn + pattern[following]).lower():
            other = pattern[following]
            if other.lower() not in _FOLLOWS[_AFTER[turn.lower()]]:
                # Deleting a truncated turn instead saves what it would cost to keep.
                apart = DELETE - TRUNCATED if (turn + other).lower() != turn + other else min(INSERT, REROLE, DELETE)
                pair = alone[at] + DELETE * (following - at - 1) + alone[following] + apart + least[following + 1]
                least[at] = max(least[at], pair)
        following = at
    return least


def cheapest_edits(pattern: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a ``pattern`` of turns whole.

    The pattern has s, u or a for each turn by its role and o for another role, in
    capitals if the turn is truncated, and x for a turn that has to go.
    """
    least, failed = _least_costs(pattern), {}
    limit = least[0]
    if not pattern:
        return 0, ""
    while True:
        # Each frame: state, means left, edits not yet tried, lowest cost that was too much, cost of the edit that led here.
        stack, letters = [[(0, _START), limit, _moves(pattern, 0, _START), float("inf"), 0]], []
        while stack:
            frame = stack[-1]
            edit = next(frame[2], None)
            if edit is None:
                stack.pop()
                failed[frame[0]] = frame[3]
                if stack:
                    letters.pop()
                    stack[-1][3] = min(stack[-1][3], frame[4] + frame[3])
                continue
            letter, cost, state = edit
            needed = cost + failed.get(state, least[state[0]])
            if needed > frame[1]:
                frame[3] = min(frame[3], needed)
                continue
            letters.append(letter)
            if state[0] == len(pattern) and state[1] in _WHOLE:
                return limit - frame[1] + cost, "".join(letters)
            stack.append([state, frame[1] - cost, _moves(pattern, *state), float("inf"), cost])
        limit = failed[0, _START]


@dataclass
class Turns:
    """A conversation's turns with the faults found in them."""

    numbers: list[int | None]
    said: list[tuple[str, str]]

    def __post_init__(self):
        self.faults, seen = [], set()
        for role, text in self.said:
            last = _LAST_VISIBLE.search(text) if _VISIBLE.search(text) else None
            fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
            self.faults.append(fault)
            seen.add((role, text))

    def pattern(self) -> str:
        """One letter for each turn, as the search for edits reads them."""
        letters = []
        for (role, _), fault in zip(self.said, self.faults, strict=True):
            letter = role[:1] if role[:1] in ("s", "u", "a") else _OTHER
            letters.append(_GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        return "".join(letters)

    def gaps(self) -> int:
        """Missing numbers between the first and the last turn."""
        known = {n for n in self.numbers if n is not None}
        return max(known) - min(known) + 1 - len(known) if known else 0

    def illegal(self) -> int:
        """Neighbouring turns whose roles may not follow each other."""
        initials = [role[:1] for role, _ in self.said]
        return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))

    def edited(self, edits: str) -> list[dict[str, str]]:
        """The turns after ``edits``."""
        left, turns = iter(self.said), []
        for edit in edits:
            role, text = ("", "") if edit == "I" else next(left)
            if edit in "IR":
                role = _ROLES["a" if turns and turns[-1]["role"][:1] == "u" else "u"]
            if edit != "D":
                turns.append({"role": role, "text": text})
        return turns


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPAIRED = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Repair each conversation of ``turns`` (conv_id, turn, role, text).

    Returns conv_id; gaps, missing turn numbers; blank, duplicate and truncated,
    turns by their first fault; illegal, neighbours whose roles don't fit; cost
    and audit, the letters of the edits; and turns, the repaired conversation.
    ``conversations`` (conv_id) adds those that may have lost all their turns.
    """
    said = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Remembered(cheapest_edits)
        for batch in batches:
            if len(search) > REMEMBERED_WORDS:
                search.clear()
            found = []
            for rows in batch.column(1).to_pylist():
                turns = Turns([r["turn"] for r in rows], [(r["role"], r["text"]) for r in rows])
                cost, audit = search[turns.pattern()]
                counts = [turns.faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
                found.append([turns.gaps(), *counts, turns.illegal(), cost, audit, turns.edited(audit)])
            types = [*[pa.int64()] * len(_COUNTS), pa.string(), _REPAIRED]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["conv_id", *_COUNTS, "audit", "turns"])

    id_type = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return whole.mapInArrow(run, f"conv_id {id_type}, {counts}, audit string, turns array<struct<role: string, text: string>>")
