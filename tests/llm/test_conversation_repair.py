"""Conversation repair against trying every edit. The chat turns are made up for the tests, some of them damaged on purpose."""

import hashlib
from itertools import product

import pytest

from vitalpanel.llm import conversation_repair
from vitalpanel.llm.conversation_repair import repair_conversations, text_digests
from vitalpanel.llm.edit_lattice import cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def every_way(turns, spoken=""):
    """Cost and letters of all ways to edit the turns, with as many insertions as can ever pay."""
    speaker = "a" if spoken.endswith("u") else "u"
    if not turns and not spoken.endswith(("u", "s")):
        yield 0, ""
    if len(spoken) < 6:
        yield from ((cost + 2, "I" + rest) for cost, rest in every_way(turns, spoken + speaker))
    if turns:
        turn, later = turns[0], turns[1:]
        yield from ((cost + 3, "D" + rest) for cost, rest in every_way(later, spoken))
        if turn != "-":
            extra = int(turn.isupper())
            if turn.lower() == speaker or turn.lower() == "s" and not spoken:
                yield from ((cost + extra, "K" + rest) for cost, rest in every_way(later, spoken + turn.lower()))
            yield from ((cost + 2 + extra, "R" + rest) for cost, rest in every_way(later, spoken + speaker))


def test_edits_equal_the_best_of_all_ways():
    for size in range(4):
        for turns in map("".join, product("suaxUS-", repeat=size)):
            assert cheapest_edits(turns) == min(every_way(turns)), turns


TALKS = {
    1: [("system", "Rules."), ("user", "Hello."), ("assistant", "Hi.")],
    2: [("user", "One?"), ("user", "One?"), ("assistant", "cut off"), ("assistant", " \n")],
    3: [("assistant", "First."), ("robot", "Second."), (None, None), ("system", "Late.")] * 3,
    4: [("user", f"Question {i}?") if i % 2 else ("assistant", f"Answer {i}.") for i in range(1, 12)],
    5: [("user", "")],
}


@pytest.mark.parametrize("piece", [2, 64])
def test_repaired_text_and_counts(spark, monkeypatch, piece):
    """Cutting conversations into pieces changes nothing."""
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    monkeypatch.setattr(conversation_repair, "JOINED", 2)
    rows = [(talk, turn * 2, role, text, "clash") for talk, turns in TALKS.items() for turn, (role, text) in enumerate(turns)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    heads = {r.conv_id: r for r in found if r.piece == 0}
    text = {c: "\n".join(r.repaired for r in sorted(found, key=lambda r: r.piece) if r.conv_id == c and r.repaired) for c in TALKS}
    assert (heads[1].audit, heads[1].cost, heads[1].gaps, text[1]) == ("KKK", 0, 2, "system:Rules.\nuser:Hello.\nassistant:Hi.")
    assert (heads[2].audit, heads[2].duplicate, heads[2].truncated, heads[2].blank) == ("KDKD", 1, 1, 1)
    assert text[2] == "user:One?\nassistant:cut off" and heads[2].cost == 7 and heads[2].illegal == 2
    assert heads[3].duplicate == 6 and heads[3].blank == 3
    assert (heads[4].audit, text[4].count("\n")) == ("K" * 11 + "I", 11) and heads[4].cost == 2
    assert (heads[5].audit, text[5]) == ("D", "")
    digests = {r.conv_id: r.repaired_sha256 for r in text_digests(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert digests == {talk: hashlib.sha256(whole.encode()).hexdigest() for talk, whole in text.items()}


def test_no_turns_and_null_columns(spark):
    table = spark.createDataFrame([(None, None, None, None, None)] * 2, SCHEMA)
    assert [(r.conv_id, r.gaps, r.blank, r.audit, r.repaired) for r in repair_conversations(table).collect()] == [(None, 0, 2, "DD", None)]
    assert repair_conversations(table.limit(0)).collect() == []
