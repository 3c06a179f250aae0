"""Repairs against every possible list of edits, and chunks against whole conversations."""

from __future__ import annotations

import random

from edits import expected
from loglens.llm.conversations import END, NOBODY, repair_conversations, repair_report, run_back, trace


def made_up_conversations(seed: int, n: int) -> dict:
    """Invented conversations with turns that are missing, repeated, blank, cut short or by the wrong role."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", None, "tool"], ["Yes.", "No! ", "cut off", "", " \n", None, "Éa?"]
    found = {}
    for c in range(n):
        rows = [(rng.choice([i, i, i, None]), rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts + [f"{i}."] * 9)) for i in range(rng.randint(1, 9))]
        found[c] = rows + [rng.choice(rows) for _ in range(rng.choice([0, 0, 1, 3]))]
    return found


def repaired(spark, conversations: dict) -> dict:
    rows = [(c, *r, "clash") for c, turns in conversations.items() for r in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, copies string")
    return {r["conv_id"]: tuple(r)[1:] for r in repair_report(repair_conversations(frame)).collect()}


def test_same_as_trying_all_edits(spark):
    conversations = made_up_conversations(5, 400) | {None: [(0, "user", "A."), (1, "assistant", "B.")]}
    assert repaired(spark, conversations) == {c: expected(rows) for c, rows in conversations.items()}


def test_small_chunks_and_a_long_conversation(spark):
    # Made-up turns of one conversation, some thousand copies of one turn among them.
    conversations = made_up_conversations(6, 30) | {99: [(i, "user", f"{i // 2}.") for i in range(700)] + [(3, "user", "again.")] * 3000}
    whole = repaired(spark, conversations)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert repaired(spark, conversations) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_runs_from_guesses_join_up():
    rng = random.Random(2)
    for _ in range(200):
        turns = [rng.choice("suua?") + rng.choice("+++-x") for _ in range(40)]
        parts, costs = ["".join(turns[i : i + 8]) for i in range(0, 40, 8)], END
        rests = []
        for part in reversed(parts):
            rests.append(costs)
            costs = run_back(part, ((0, 0, 0, 0), costs))[1]
        assert costs == run_back("".join(turns), (END,))[0]
        state, edits = NOBODY, []
        for part in parts:
            found = trace(part, rests.pop(), state)
            state, edits = found[-1][2], edits + [f[0] for f in found]
        assert edits == [f[0] for f in trace("".join(turns), END, NOBODY)]


def test_no_turns(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(frame)).count() == 0
