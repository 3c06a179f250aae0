"""Repair the turns of conversations by the cheapest edits.

A repaired conversation is empty or has an optional system turn, then turns of user and
assistant in pairs.  The edits are found by dynamic programming over a conversation's turns,
from its end: for each role that may have spoken last, what the rest costs at least.  As one
conversation may hold much of a table, it is cut into chunks that are worked on at once.  Each
starts from guessed costs.  Only the differences between costs decide on edits, and few
different ones occur, so runs from guesses soon meet; passes add guesses until each chunk has
been run from what its successor really gives.  Then the edits are traced forwards.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from io import StringIO
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from loglens.llm.storage import stored

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
WHITE, SENTENCE_ENDS = " \t\n\x0b\f\r", ".!?"
# Who spoke last: nobody yet, system, user or assistant.
NOBODY, STATES = " ", " sua"
ALLOWED = {(NOBODY, "s"), (NOBODY, "u"), ("s", "u"), ("a", "u"), ("u", "a")}
# Costs of the rest after a conversation's end, where only nobody and the assistant may have spoken last.
# A missing turn would be inserted, but an edit list never ends so: deleting what lacks it costs less.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


@lru_cache(maxsize=None)
def edits(turn: str, state: str) -> list[tuple[str, int, str]]:
    """What can be done with a turn: ``(edits, cost, who spoke last after it)``, in the order of the edits' names.

    ``turn`` is the initial of its role and ``+`` (whole), ``-`` (truncated) or ``x`` (to be deleted).
    The turn's own edit (Delete, Keep or Rerole) may follow up to two inserted turns.
    """
    role, fault = turn
    found = []
    for inserted in range(3):
        cost, names = inserted * INSERT, "I" * inserted
        reply = "a" if state == "u" else "u"
        found.append((names + "D", cost + DELETE, state))
        if fault != "x":
            cost += TRUNCATED * (fault == "-")
            found.append((names + "R", cost + REROLE, reply))
            if (state, role) in ALLOWED:
                found.append((names + "K", cost, role))
        state = reply
    return sorted(found)


@lru_cache(maxsize=None)
def costs_before(turn: str, rest: Costs) -> Costs:
    """The costs from a turn on, given those after it; the least is 0, as only differences matter."""
    costs = [min(cost + rest[STATES.index(after)] for _, cost, after in edits(turn, s)) for s in STATES]
    return tuple(c - min(costs) for c in costs)


def _turns(chunk: str) -> list[str]:
    return [chunk[i : i + 2] for i in range(0, len(chunk), 2)]


def run_back(chunk: str, guesses: tuple[Costs, ...]) -> list[Costs]:
    """The costs before a chunk of turns for each guess of those after it; guesses that meet go on as one."""
    now, groups = list(guesses), range(len(guesses))
    for turn in reversed(_turns(chunk)):
        now = [costs_before(turn, c) for c in now]
        if len(distinct := list(dict.fromkeys(now))) < len(now):
            now, groups = distinct, [distinct.index(now[g]) for g in groups]
    return [now[g] for g in groups]


def trace(chunk: str, rest: Costs, state: str, spoke: str = "") -> list[tuple[str, str, str, str]]:
    """The first of the cheapest lists of edits for a chunk, given the costs after it and who spoke last before it.

    For each turn: its edits, the roles inserted before it, who spoke last after it in the repaired
    conversation, and before it in the given one.
    """
    turns, costs = _turns(chunk), [rest]
    for turn in reversed(turns[1:]):
        costs.append(costs_before(turn, costs[-1]))
    out = []
    for turn in turns:
        after = costs.pop()
        _, names, last = min((cost + after[STATES.index(s)], names, s) for names, cost, s in edits(turn, state))
        inserted = ("aua" if state == "u" else "uau")[: len(names) - 1]
        out.append((names, inserted, last, spoke))
        state, spoke = last, turn[0]
    return out


def _in_sequence(frame: DataFrame, order: Column, work: Callable[[Iterator[dict]], Iterator[dict]], schema: StructType) -> DataFrame:
    """What ``work`` yields for the rows of each conversation, which it reads one after another in the given order."""
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(b.to_pylist() for b in batches)
        out = chain.from_iterable(work(turns) for _, turns in groupby(rows, itemgetter("conv_id")))
        while part := list(islice(out, 1000)):
            yield pa.RecordBatch.from_pylist(part, types)

    return frame.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(run, schema)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for what each batch holds of a conversation, numbered in the order of the turns."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        runs = pc.run_end_encode(batch["conv_id"])
        ends = np.array(runs.run_ends, np.int32)
        turns = batch.select(batch.schema.names[1:]).to_struct_array()
        lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), turns)
        yield pa.RecordBatch.from_arrays([runs.values, pa.array(number + np.arange(len(ends))), lists], ["conv_id", "chunk", "turns"])
        number += len(ends)


def _distinct_turns(turns: DataFrame) -> DataFrame:
    """The distinct turns without their texts: their copies, and the first fault of the first copy."""
    role = F.col("role").substr(1, 1)
    spoken = F.rtrim(F.col("text"), F.lit(WHITE))
    same = turns.groupBy(
        "conv_id", "turn", "role", F.substring("text", 1, 64).alias("head"), F.md5("text").alias("key"),
        F.when(role.isin("s", "u", "a"), role).otherwise("?").alias("initial"),
        F.when(spoken == "", "blank").when(~F.right(spoken, F.lit(1)).isin(*SENTENCE_ENDS), "truncated").alias("own_fault"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    seen = same.groupBy("conv_id", "role", "key").agg(F.min("turn").alias("turn"), F.bool_or(F.isnull("turn")).alias("unnumbered"))
    first = seen.select("conv_id", F.when(~F.col("unnumbered"), F.col("turn")).alias("turn"), "role", "key", F.lit(True).alias("first"))
    found = same.alias("s").join(first.alias("f"), _same_turn("s", "f"), "left")
    duplicate = F.isnull("first") & ~F.col("own_fault").eqNullSafe("blank")
    return found.select("s.*", F.when(duplicate, "duplicate").otherwise(F.col("own_fault")).alias("fault")).drop("own_fault")


def _same_turn(a: str, b: str) -> Column:
    pairs = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in ("conv_id", "turn", "role", "key")]
    return reduce(Column.__and__, pairs)


def _traced(turns: DataFrame) -> DataFrame:
    """The distinct turns with their ``names`` of edits, roles ``inserted``, who spoke ``last`` after them and whom they ``follow``."""
    conv = turns.schema["conv_id"]
    fields = ["turn", "role", "key", "copies", "fault"]
    order = ["conv_id", "turn", "role", "head", "key"]
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "-").otherwise("+")
    code = F.concat("initial", mark).alias("code")
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", *fields, code)
    schema = StructType([conv]).add("chunk", "long").add("turns", ArrayType(StructType(ordered.schema.fields[1:])))
    chunks = stored(ordered.mapInArrow(_chunks, schema).withColumn("codes", F.array_join("turns.code", "")), "conversation-chunks")

    # Each pass runs the chunks from all costs met so far.  Those are few however long the conversations are,
    # since no two costs differ by more than it takes to delete or insert a few turns.
    met = [END]
    while True:
        run = F.udf(lambda codes, known=tuple(met): run_back(codes, known), "array<array<int>>")
        runs = chunks.select("conv_id", "chunk", "codes", run("codes").alias("runs"))
        costs = runs.select(F.explode("runs").alias("c")).distinct().collect()
        new = {tuple(r["c"]) for r in costs}.difference(met)
        if not new:
            break
        met += sorted(new)

    def stitch_back(chunks: Iterator[dict]) -> Iterator[dict]:
        rest = 0
        for c in chunks:
            yield c | {"rest": rest}
            rest = met.index(tuple(c["runs"][rest]))

    def stitch_on(chunks: Iterator[dict]) -> Iterator[dict]:
        state, spoke = NOBODY, ""
        for c in chunks:
            yield c | {"state": state, "spoke": spoke}
            state, spoke = c["exits"][STATES.index(state)], c["codes"][-2]

    ends = _in_sequence(runs, F.desc("chunk"), stitch_back, StructType([conv]).add("chunk", "long").add("codes", "string").add("rest", "integer"))
    exits = F.udf(lambda codes, rest: "".join(trace(codes, met[rest], s)[-1][2] for s in STATES), "string")
    ends = ends.withColumn("exits", exits("codes", "rest"))
    starts = _in_sequence(ends, F.asc("chunk"), stitch_on, StructType().add("chunk", "long").add("rest", "integer").add("state", "string").add("spoke", "string"))
    edit = F.udf(lambda codes, rest, state, spoke: trace(codes, met[rest], state, spoke), "array<struct<names string, inserted string, last string, follows string>>")
    traced = chunks.join(starts, "chunk").withColumn("edits", edit("codes", "rest", "state", "spoke"))
    each = traced.select("conv_id", "chunk", F.posexplode(F.arrays_zip("turns", "edits")).alias("place", "t"))
    return each.select("conv_id", F.struct("chunk", "place").alias("position"), "t.turns.*", "t.edits.*")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that put each conversation's turns in order, for ``(conv_id, turn, role, text)``.

    Turns are taken by ``turn`` (NULL first), those of one number by role, then by their first 64
    characters.  Keeping a turn costs nothing, giving it the role of user or assistant 1, deleting it 2,
    inserting an empty one 5; a turn that stays though its text ends without ``.``, ``!`` or ``?`` costs 5
    more.  Blank turns, and those whose role and text were seen earlier in the conversation, must go.  Of
    the cheapest lists of edits the first in alphabetical order is taken.  NULL roles and texts count as a
    space; turns without ``conv_id`` are one conversation; other columns are left out.

    Gives a row per distinct turn: ``conv_id``, ``position`` (sorts as the turns do), ``turn``, ``copies``,
    ``fault`` of the first copy (``blank``, ``duplicate`` or ``truncated``; the others are blank or
    duplicates), ``audit`` (initials of the edits: Keep, Rerole, Delete, Insert), ``cost``, ``illegal``
    (how often a copy follows a role that it may not follow) and ``messages``, the repaired turns that
    come of it, as ``(role, text)``.
    """
    space = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    turns = conversations.select("conv_id", "turn", space("role"), space("text"))
    edited = _traced(_distinct_turns(turns))
    texts = turns.groupBy("conv_id", "turn", "role", F.md5("text").alias("key")).agg(F.any_value("text").alias("text"))
    full = edited.alias("e").join(texts.alias("t"), _same_turn("e", "t")).select("e.*", "t.text")

    own, copies = F.right("names", F.lit(1)), F.col("copies") - 1
    name = lambda initial: F.when(initial == "u", "user").otherwise("assistant")
    message = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    inserted = F.transform(F.filter(F.split("inserted", ""), lambda i: i != ""), lambda i: message(name(i), F.lit("")))
    kept = F.array(message(F.when(own == "K", F.col("role")).otherwise(name(F.col("last"))), F.col("text")))
    truncated = F.when((own != "D") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    cost = INSERT * F.char_length("inserted") + F.when(own == "D", DELETE).when(own == "R", REROLE).otherwise(0) + truncated + DELETE * copies
    follows = (F.col("follows") != "") & ~F.concat("follows", F.col("role").substr(1, 1)).isin("su", "ua", "au")
    return full.select(
        "conv_id", "position", "turn", "copies", "fault",
        F.concat("names", F.repeat(F.lit("D"), copies.cast("int"))).alias("audit"),
        cost.alias("cost"),
        (follows.cast("long") + copies).alias("illegal"),
        F.when(own == "D", inserted).otherwise(F.concat(inserted, kept)).alias("messages"),
    )


def _summary(turns: Iterator[dict]) -> Iterator[dict]:
    total = Counter(blank=0, duplicate=0, truncated=0, illegal=0, cost=0)
    audit, digest, numbers, last, separator = StringIO(), hashlib.sha256(), 0, None, b""
    for t in turns:
        if t["turn"] is not None:
            first = t["turn"] if numbers == 0 else first
            numbers += t["turn"] != last
            last = t["turn"]
        total[t["fault"]] += 1
        total["blank" if t["fault"] == "blank" else "duplicate"] += t["copies"] - 1
        total.update(illegal=t["illegal"], cost=t["cost"])
        audit.write(t["audit"])
        for m in t["messages"]:
            digest.update(separator + f"{m['role']}:{m['text']}".encode())
            separator = b"\n"
    gaps = last - first + 1 - numbers if numbers else 0
    yield {"conv_id": t["conv_id"], "gaps": gaps, **total, "audit": audit.getvalue(), "repaired_sha256": digest.hexdigest()}


def repair_report(repaired: DataFrame) -> DataFrame:
    """What ``repair_conversations`` found and did, one row per conversation.

    Gives the missing numbers between the first and last turn (``gaps``), the turns by fault, the ``illegal``
    steps, the ``cost``, the whole ``audit`` and a digest of the repaired turns as lines of ``role:text``.  A
    digest takes a conversation from front to back, so one task reads it, but never holds more than a batch.
    """
    schema = StructType([repaired.schema["conv_id"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    return _in_sequence(repaired, F.asc("position"), _summary, schema.add("audit", "string").add("repaired_sha256", "string"))
