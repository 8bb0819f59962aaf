"""Conversation repair against a search through all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tickframe.llm import conversations
from tickframe.llm.conversations import BLANK, BREAKS_OFF, REPEAT, SOUND, lightest_repair

SOUND_ROLES = re.compile("(s?(ua)+)?")


def _brute(kinds: str, faults: list[int]) -> tuple[int, str]:
    """The least (cost, edits) over all edits with at most three inserted turns."""
    slots = [[("D", "", 3)] for _ in kinds]
    for slot, kind, fault in zip(slots, kinds, faults):
        if fault < REPEAT:
            slot += [("K", kind, fault), ("R", "u", 2 + fault), ("R", "a", 2 + fault)]
    found = []
    for choice in itertools.product(*slots):
        for n in range(4):
            for gaps in itertools.combinations_with_replacement(range(len(kinds) + 1), n):
                for roles in itertools.product("ua", repeat=n):
                    edits = []
                    for i in range(len(kinds) + 1):
                        edits += [("I", r, 2) for g, r in zip(gaps, roles) if g == i]
                        edits += [choice[i]] if i < len(kinds) else []
                    if SOUND_ROLES.fullmatch("".join(e[1] for e in edits)):
                        found.append((sum(e[2] for e in edits), "".join(e[0] for e in edits)))
    return min(found)


def test_cheapest_edits_equal_a_search_through_all():
    pick = random.Random(3)
    for _ in range(150):
        kinds = "".join(pick.choice("suua-") for _ in range(pick.randint(0, 4)))
        faults = [pick.choice([SOUND, SOUND, BREAKS_OFF, REPEAT, BLANK]) for _ in kinds]
        assert lightest_repair(kinds, bytes(faults)) == _brute(kinds, faults), (kinds, faults)


def test_a_long_conversation_is_repaired():
    cost, audit = lightest_repair("ua" * 50_000 + "u", bytes(100_001))
    assert (cost, len(audit)) == (2, 100_002) and audit.endswith("KI")


def _table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_faults_and_repaired_turns(spark):
    turns = _table(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi"),
        (2, 0, "user", " \t"), (2, None, None, None),
        (3, 5, "tool", "Done."), (3, 6, "assistant", "So it is."),
        (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")])
    plan = conversations.plans(turns)
    found = {r.conv_id: tuple(r)[1:] for r in plan.collect()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKDK"), 2: (0, 2, 0, 0, 1, 6, "DD"), 3: (0, 0, 0, 0, 1, 2, "RK"),
                     None: (0, 0, 0, 0, 0, 0, "KK")}
    rows = [tuple(r) for r in conversations.repaired(turns, plan).collect()]
    assert sorted(rows, key=str) == sorted([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi"),
        (3, 0, "user", "Done."), (3, 1, "assistant", "So it is."), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")], key=str)


def test_inserted_turns_stand_in_their_places(spark):
    turns = _table(spark, [(1, 0, "assistant", "Yes."), (1, 1, "user", "And then?"), (1, 2, "user", "What?")])
    plan = conversations.plans(turns)
    assert [(r.cost, r.audit) for r in plan.collect()] == [(4, "IKKR")]
    assert [r.role + ":" + r.text for r in conversations.repaired(turns, plan).collect()] == [
        "user:", "assistant:Yes.", "user:And then?", "assistant:What?"]
    lone = _table(spark, [(7, 0, "user", "Hello.")])
    rows = conversations.repaired(lone, conversations.plans(lone)).collect()
    assert [tuple(r) for r in rows] == [(7, 0, "user", "Hello."), (7, 1, "assistant", "")]


@pytest.mark.parametrize("extra", [False, True])
def test_empty_tables_and_extra_columns(spark, extra):
    turns = _table(spark, [(1, 0, "user", "Hello."), (1, 1, "assistant", "Hi.")])
    if extra:
        turns = turns.selectExpr("*", "'x' as audit", "1 as part", "2 as position", "3 as copy")
        assert [r.audit for r in conversations.plans(turns).collect()] == ["KK"]
        assert conversations.repaired(turns, conversations.plans(turns)).count() == 2
    else:
        none = turns.limit(0)
        assert conversations.plans(none).count() == conversations.repaired(none, conversations.plans(none)).count() == 0
