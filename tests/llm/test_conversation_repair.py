"""Conversation repair against a search through all edits."""

import hashlib
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from folio.llm.conversation_repair import (COST, FAULTS, INITIALS, cheapest_edits, conversation_digests, plan_repairs,
                                           repaired_turns)


def by_trying(turns):
    """Cheapest edits of (role initial, fault) turns, by trying every edit and role with up to two turns inserted anywhere."""
    ways = {("", 0, "")}  # role initials, cost, edits
    for turn in [*turns, None]:
        ways = {(roles + "".join(new), cost + len(new) * COST["I"], edits + len(new) * "I")
                for roles, cost, edits in ways for n in range(3) for new in product("ua", repeat=n)}
        if turn:
            role, fault = turn
            after = {(roles, cost + COST["D"], edits + "D") for roles, cost, edits in ways}
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                after |= {(r + role, c + extra, e + "K") for r, c, e in ways}
                after |= {(r + new, c + extra + COST["R"], e + "R") for r, c, e in ways for new in "ua"}
            ways = after
        legal = lambda roles: ("ua" * len(roles)).startswith(roles.removeprefix("s"))
        ways = {w for w in ways if legal(w[0])}
    return min((c, e) for r, c, e in ways if r == "" or r[-1] == "a")


def test_edits_of_single_turns():
    kind = lambda role, fault="": INITIALS.index(role) * len(FAULTS) + FAULTS.index(fault)
    assert cheapest_edits(b"") == (0, "")
    assert cheapest_edits(bytes([kind("u"), kind("a")])) == (0, "KK")
    assert cheapest_edits(bytes([kind("s"), kind("a"), kind("a")])) == (1, "KRK")
    assert cheapest_edits(bytes([kind("u"), kind("u", "blank"), kind("a")])) == (2, "KDK")
    assert cheapest_edits(bytes([kind("s")])) == (2, "D")


TURN = st.tuples(st.sampled_from(INITIALS), st.sampled_from(FAULTS))


@settings(max_examples=60, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_equals_a_search_through_all_edits(turns):
    kinds = bytes(INITIALS.index(role) * len(FAULTS) + FAULTS.index(fault) for role, fault in turns)
    assert cheapest_edits(kinds) == by_trying(turns)


# Made-up turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello."),
    (2, 0, "user", "One."), (2, 1, "user", "Two."), (2, 1, "user", "Two."), (2, 4, "assistant", "and"), (2, 5, "assistant", " \n"),
    (3, None, None, None), (4, None, "user", "What?"), (4, 2, "tool", "42."), (None, 7, "assistant", "Lost.\u2028"),
]


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, edits int")
    plans = plan_repairs(turns).cache()
    rows = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert rows == {1: (1, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 3, 7, "KRDDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                    4: (0, 0, 0, 0, 1, 1, "KR"), None: (0, 0, 0, 1, 0, 2, "D")}
    repaired = repaired_turns(turns, plans)
    texts = {}
    for r in repaired.collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts == {1: ["system:Be kind.", "user:Hi?", "assistant:Hello."], 2: ["user:One.", "assistant:Two."],
                     4: ["user:What?", "assistant:42."]}
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}


def test_one_very_long_conversation(spark):
    n = 30_000
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0 OR id % 100 = 51, 'user', 'assistant') AS role",
                                      "concat('Turn ', id, '.') AS text")
    row = plan_repairs(turns).first()
    assert (row["cost"], row["edits"].count("R"), len(row["edits"])) == (n // 100, n // 100, n)


def test_no_rows(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = plan_repairs(turns)
    assert plans.count() == 0 and conversation_digests(repaired_turns(turns, plans)).count() == 0
