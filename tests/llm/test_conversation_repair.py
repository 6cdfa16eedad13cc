"""Conversation repair against a plain search over all edits."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from reelfeat.llm import conversation_repair as repair

GRAMMAR = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """(cost, audit) by trying every edit of every turn, with the roles so far as only memory."""

    @lru_cache(maxsize=None)
    def rest(at, last, inserts):
        found = []
        if at == len(turns) and last in ("", "a"):
            found.append((0, ""))
        if inserts < 3:
            for role in "ua":
                if role in {"": "u", "s": "u", "u": "a", "a": "u"}[last]:
                    found += [(c + 3, "I" + e) for c, e in rest(at, role, inserts + 1)]
        if at < len(turns):
            turn = turns[at]
            found += [(c + 4, "D" + e) for c, e in rest(at + 1, last, 0)]
            if turn != "-":
                late = 3 * turn.isupper()
                for role in {turn.lower(), "u", "a"}:
                    if role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
                        price, edit = (0, "K") if role == turn.lower() else (3, "R")
                        found += [(c + price + late, edit + e) for c, e in rest(at + 1, role, 0)]
        return [min(found)] if found else []

    return rest(0, "", 0)[0]


def cost(turns, audit):
    total, at = 0, iter(turns)
    for edit in audit:
        turn = "-" if edit == "I" else next(at)
        total += {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + 3 * (turn.isupper() and edit != "D")
    return total


def test_edits_are_the_cheapest_and_first():
    for length in range(5):
        for turns in itertools.product("suaxSUA-", repeat=length):
            audit = "".join(repair.cheapest_edits(turns))
            assert (cost(turns, audit), audit) == cheapest(turns), turns
    assert repair.advance.cache_info().currsize < 5000


def test_long_conversations_hand_on_edits_early():
    rng = random.Random(8)
    turns = [rng.choice("uauauaxUA-s") for _ in range(600)]
    pieces = list(repair.cheapest_edits(turns, pause=7))
    assert "".join(pieces) == cheapest_long(turns)
    assert max(map(len, pieces)) < 100


def cheapest_long(turns):
    """The same search from front to back, for conversations too long for recursion."""
    ways = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):
            for last, (c, e) in list(ways.items()):
                role = "a" if last == "u" else "u"
                ways[role] = min(ways.get(role, (c + 3, e + "I")), (c + 3, e + "I"))
        if turn is None:
            return min(ways[last] for last in ("", "a") if last in ways)[1]
        after = {}
        for last, (c, e) in ways.items():
            found = [(last, c + 4, "D")]
            if turn != "-":
                late = 3 * turn.isupper()
                found += [(r, c + late + 3 * (r != turn.lower()), "K" if r == turn.lower() else "R")
                          for r in {turn.lower(), "u", "a"}
                          if r in {"": "su", "s": "u", "u": "a", "a": "u"}[last]]
            for role, price, edit in found:
                way = price, e + edit
                after[role] = min(after.get(role, way), way)
        ways = after


#: Turns made up for the test: (conv_id, turn, role, text).
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "What now?"), (2, 1, "user", "What now?"), (2, 3, "assistant", "It ends in the"),
    (3, 5, "tool", " \t"), (3, None, "assistant", "First."), (3, 7, None, None),
    (None, 0, "user", "Whose is this?"), (None, 1, "user", "And this?"),
    (4, 0, "user", "Equal turns."), (4, 0, "assistant", "Equal turns."), (4, 0, "user", "Equal turns."),
]


@pytest.fixture
def turns(spark):
    rows = [(*t, "x", 1) for t in TURNS]
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, edit string, place int")


def test_report(spark, turns):
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (9,), (9,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hello!")),
        2: (1, 0, 1, 1, 1, 7, "KDK", sha("user:What now?", "assistant:It ends in the")),
        3: (1, 2, 0, 0, 2, 11, "IKDD", sha("user:", "assistant:First.")),
        # Equal turns come in order of their roles, the user's second one is a duplicate.
        4: (0, 0, 1, 0, 1, 10, "IKKDI", sha("user:", "assistant:Equal turns.", "user:Equal turns.",
                                            "assistant:")),
        None: (0, 0, 0, 0, 1, 3, "KR", sha("user:Whose is this?", "assistant:And this?")),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }


def test_repaired_conversations_follow_the_grammar(turns):
    rows = repair.repair(turns).where("edit != 'D'").orderBy("conv_id", "step").collect()
    for _, own in itertools.groupby(rows, key=lambda r: r["conv_id"]):
        assert GRAMMAR.fullmatch("".join(r["role"][0] for r in own))
    assert repair.repair(turns.limit(0)).count() == 0
