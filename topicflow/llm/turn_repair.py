"""Repair the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which they are tried
AT_ONCE = 100  # conversations that a task holds as Python objects
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# What may follow: a system turn first or not at all, then user and assistant by turns, up to an assistant.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
FOLLOWS = {(START, "s"): AFTER_SYSTEM, **{(state, "u"): AFTER_USER for state in (START, AFTER_SYSTEM, AFTER_ASSISTANT)}, (AFTER_USER, "a"): AFTER_ASSISTANT}
WANTED = {START: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
LEGAL_PAIRS = ("su", "ua", "au")


class Turn(NamedTuple):
    initial: str  # of the role
    gone: bool  # blank or a duplicate, so it must be deleted
    truncated: bool


def least_costs(turns: list[Turn]) -> list[int]:
    """For each place, a lower bound of the cost of all turns from there on.

    Turns that must go cost a deletion, truncated ones at least their surcharge. Of the others, two
    neighbours that may not follow each other need an edit; pairs that share no turn add up.
    """
    out = [0] * (len(turns) + 1)
    sure = pairs = after_next = 0  # costs of single turns; best sums of pairs from the next kept turn on, and from the one after it
    following = None
    for k in range(len(turns) - 1, -1, -1):
        turn = turns[k]
        if turn.gone:
            sure += DELETE_COST
        else:
            sure += TRUNCATED_COST * turn.truncated
            best = pairs
            if following and turn.initial + following.initial not in LEGAL_PAIRS:
                extra = DELETE_COST - TRUNCATED_COST if turn.truncated or following.truncated else min(DELETE_COST, INSERT_COST, REROLE_COST)
                best = max(best, after_next + extra)
            pairs, after_next, following = best, pairs, turn
        out[k] = sure + pairs
    return out


def moves(turn: Turn | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(edit, cost, turns consumed, next state) of the edits possible before or at ``turn``, in the order of their letters."""
    to_wanted = FOLLOWS[state, WANTED[state][0]]
    if turn:
        yield DELETE, DELETE_COST, 1, state
    yield INSERT, INSERT_COST, 0, to_wanted
    if turn and not turn.gone:
        surcharge = TRUNCATED_COST * turn.truncated
        if (state, turn.initial) in FOLLOWS:
            yield KEEP, surcharge, 1, FOLLOWS[state, turn.initial]
        yield REROLE, REROLE_COST + surcharge, 1, to_wanted


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """(cost, edits): the cheapest edits that make the turns legal; of equally cheap ones the first in the order of letters.

    Iterative-deepening A*: a depth-first search in the order of letters, within a cost bound that
    rises to the least cost that would have gone beyond it. The table ``needs`` keeps for each failed
    place and state how much its rest costs at least, through all rounds, so no subtree is searched twice
    with the same means. The search keeps its own stack, so long conversations don't exhaust Python's.
    """
    bounds = least_costs(turns)
    needs: dict[tuple[int, int], int] = {}
    limit = bounds[0]
    while True:
        edits: list[str] = []
        stack = [[0, START, limit, None, 1 << 62]]  # place, state, budget, edits left to try, least cost found to fail
        while stack:
            at, state, budget, left, least = frame = stack[-1]
            if left is None:
                if at == len(turns) and state in (START, AFTER_ASSISTANT):
                    return limit - budget, "".join(edits)
                # Coming here again on the way down, with less to spend, can't do better.
                needs[at, state] = budget + 1
                left = frame[3] = moves(turns[at] if at < len(turns) else None, state)
            for edit, cost, step, target in left:
                need = cost + needs.get((at + step, target), bounds[at + step])
                if need <= budget:
                    edits.append(edit)
                    stack.append([at + step, target, budget - cost, None, 1 << 62])
                    break
                frame[4] = min(frame[4], need)
            else:
                needs[at, state] = max(frame[4], budget + 1)
                stack.pop()
                if stack:
                    edits.pop()
                    above = stack[-1]
                    above[4] = min(above[4], above[2] - budget + needs[at, state])
        limit = needs[0, START]


def apply_edits(turns: list[dict], edits: str) -> list[dict]:
    """The repaired (role, text) turns; inserted ones have an empty text."""
    out, state, rest = [], START, iter(turns)
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        role = turn["role"] if edit == KEEP else WANTED[state]
        state = FOLLOWS[state, role[0]]
        out.append({"role": role, "text": turn["text"]})
    return out


def repair(turns: list[dict]) -> dict:
    """Faults of a conversation's (role, text) turns, and their repair; a turn's first fault counts."""
    seen, marked, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for turn in turns:
        words = turn["text"].rstrip(WHITE_SPACE)
        key = (turn["role"], turn["text"])
        fault = "blank" if not words else "duplicate" if key in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        marked.append(Turn(turn["role"][:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum(a.initial + b.initial not in LEGAL_PAIRS for a, b in zip(marked, marked[1:]))
    cost, edits = cheapest_edits(marked)
    return faults | {"illegal": illegal, "cost": cost, "edits": edits, "repaired": apply_edits(turns, edits)}


RESULT = "blank long, duplicate long, truncated long, illegal long, cost long, edits string, repaired array<struct<role:string,text:string>>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, edits, repaired): one row per conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A conversation's turns are taken by
    turn number, nulls first, then role and text. Null roles and texts count as one space. Turns without conv_id
    are one conversation. ``gaps`` counts the numbers missing between the first and the last turn. A turn is
    blank, a duplicate of an earlier one, or truncated (its text doesn't end a sentence); ``illegal`` counts neighbours whose
    roles may not follow each other. ``repaired`` has a system turn first or none, then user and assistant by
    turns, and ``edits`` the letters of the edits that led there: Delete, Insert, Keep, Rerole.

    A conversation becomes one value, so one task holds it whole.
    """
    ship_package(turns.sparkSession)
    text = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    numbers = F.array_compact("turns.turn")
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    rows = rows.select("conv_id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), "turns")
    names = [part.split()[0] for part in RESULT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        kinds = [pa.int64()] * 5 + [pa.string(), pa.list_(turn)]
        for part in (batch.slice(k, AT_ONCE) for batch in batches for k in range(0, batch.num_rows, AT_ONCE)):
            found = [repair(turns) for turns in part.column("turns").to_pylist()]
            columns = [pa.array([row[name] for row in found], kind) for name, kind in zip(names, kinds)]
            yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("gaps"), *columns], ["conv_id", "gaps", *names])

    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, gaps long, {RESULT}")
