import heapq
import random
import re

from topicflow.llm.turn_repair import Turn, apply_edits, cheapest_edits, repair, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")


def brute(turns):
    """All edit strings that may lead to a legal order, cheapest first and then by letters."""
    heap = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, edits
        more = [(cost + 3, edits + "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            turn = turns[at]
            more.append((cost + 4, edits + "D", at + 1, roles))
            if not turn.gone:
                surcharge = 3 * turn.truncated
                more.append((cost + surcharge, edits + "K", at + 1, roles + turn.initial))
                more += [(cost + 3 + surcharge, edits + "R", at + 1, roles + r) for r in "ua"]
        for state in more:
            if re.fullmatch("s?(ua)*u?", state[3]):
                heapq.heappush(heap, state)


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(24)
    for _ in range(600):
        turns = [Turn(rng.choice("suuaax "), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 4))]
        turns = [t._replace(truncated=t.truncated and not t.gone) for t in turns]
        assert cheapest_edits(turns) == brute(turns), turns


def test_long_conversation():
    rng = random.Random(25)
    turns = [Turn(rng.choice("uuaas"), rng.random() < 0.1, False) for _ in range(1000)]
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == 1000 and cost == 4 * edits.count("D") + 3 * (edits.count("I") + edits.count("R"))


# Made-up turns with one fault each.
DAMAGED = [("system", "Be kind."), ("user", "Hello?"), ("user", "Hello?"), ("assistant", " \t"), ("assistant", "Good day"), ("assistant", "Bye.")]


def test_faults_and_repaired_turns():
    found = repair([{"role": r, "text": t} for r, t in DAMAGED])
    assert (found["blank"], found["duplicate"], found["truncated"], found["illegal"]) == (1, 1, 1, 3)
    assert (found["edits"], found["cost"]) == ("KKDDDK", 12)
    assert [(t["role"], t["text"]) for t in found["repaired"]] == [DAMAGED[0], DAMAGED[1], DAMAGED[5]]
    assert apply_edits([{"role": "assistant", "text": "x."}], "IK") == [{"role": "user", "text": ""}, {"role": "assistant", "text": "x."}]


def test_table_with_nulls_gaps_repeated_and_extra_columns(spark):
    kind = "conv_id long, turn long, role string, text string, turns string"
    rows = [(1, 9, "assistant", "b.", "x"), (1, 4, "user", "a.", "x"), (1, None, None, None, "x"), (2, None, "user", "?", "x"), (None, 1, "user", "c.", "x"), (None, 1, "user", "c.", "x")]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, kind)).collect()}
    assert {k: (r["gaps"], r["blank"], r["duplicate"], r["illegal"], r["cost"], r["edits"]) for k, r in found.items()} == {
        1: (4, 1, 0, 1, 4, "DKK"), 2: (0, 0, 0, 0, 3, "KI"), None: (0, 0, 1, 1, 7, "KDI"),
    }
    assert repair_conversations(spark.createDataFrame([], kind)).collect() == []
