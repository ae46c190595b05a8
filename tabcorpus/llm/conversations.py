"""Repairing the turn structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then user and assistant turns in
pairs, or no turns at all.  Turns can be kept, given another role, deleted or inserted.
How many turns are read and what the last one was make a lattice; edits are its edges.
The cheapest way through is found by Dijkstra's search from both ends at once.

Long conversations are searched in blocks.  Spark sorts the turns, so tasks read them
in order and never hold a conversation's texts.  What one task does hold is a letter
for each turn and edit, the size of the audit that it returns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabcorpus.session import materialize

#: What the last turn was: none, system, user or assistant; and which turn may follow it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
SOUND_ENDS = (START, ASSISTANT)
#: The turn that an insertion or a change of role makes after each state.
NEXT_ROLE = ("user", "user", "assistant", "user")

INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
NEVER = 10**9
#: Turns searched at once.
BLOCK = 32
WHITE = " \t\n\x0b\x0c\r"

Edge = tuple[int, int, int, str]


def steps(turns: str, read: int, state: int) -> Iterator[Edge]:
    """Edges out of a node: turns read, state, cost and the edit's letter.

    ``turns`` has two letters a turn: its role's initial, and ``k`` for a sound one, ``t``
    for a truncated one, or another for one that must go.
    """
    made = FOLLOWS[state, NEXT_ROLE[state][0]]
    yield read, made, INSERT, "I"
    if 2 * read < len(turns):
        role, fault = turns[2 * read], turns[2 * read + 1]
        yield read + 1, state, DELETE, "D"
        if fault in "kt":
            extra = TRUNCATED if fault == "t" else 0
            yield read + 1, made, REROLE + extra, "R"
            if (state, role) in FOLLOWS:
                yield read + 1, FOLLOWS[state, role], extra, "K"


@lru_cache(100_000)
def cheapest(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str]:
    """Least cost, and the least audit of that cost, from ``start`` over all turns to one of ``ends``.

    Both searches settle nodes by cost and then by place, as a turn kept costs nothing.
    They stop when no path through unsettled nodes can cost as little as the best one
    found, so every crossing of that cost is known, and the least audit is among them.
    The cost is ``NEVER`` where no edits lead there.
    """
    last = len(turns) // 2
    out = {(i, s): list(steps(turns, i, s)) for i in range(last + 1) for s in range(4)}
    into: dict[tuple[int, int], list[Edge]] = {node: [] for node in out}
    for (i, s), edges in out.items():
        for j, t, cost, letter in edges:
            into[j, t].append((i, s, cost, letter))
    ahead, behind = {(0, start): (0, "")}, {(last, s): (0, "") for s in ends}
    front, back = [(0, 0, start)], [(0, -last, s) for s in ends]
    best = 0 if (0, start) in behind else NEVER
    while front and back and front[0][0] + back[0][0] <= best:
        forward = front[0][0] <= back[0][0]
        heap, known, other, edges = (front, ahead, behind, out) if forward else (back, behind, ahead, into)
        total, place, state = heappop(heap)
        node = abs(place), state
        reached, audit = known[node]
        if reached < total:
            continue
        for i, s, cost, letter in edges[node]:
            label = total + cost, audit + letter if forward else letter + audit
            if (i, s) not in known or label < known[i, s]:
                known[i, s] = label
                heappush(heap, (label[0], i if forward else -i, s))
            if (i, s) in other:
                best = min(best, label[0] + other[i, s][0])
    crossings = [audit + behind[node][1] for node, (cost, audit) in ahead.items()
                 if node in behind and cost + behind[node][0] == best]
    return best, min(crossings, default="")


def repair(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits that make a conversation sound.

    Between blocks one audit is kept for each state.  What these have in common is set
    aside, so that long conversations don't copy it again and again.
    """
    if len(turns) <= 2 * BLOCK:
        return cheapest(turns, START, SOUND_ENDS)
    done, open_ = [], {START: (0, "")}
    for at in range(0, len(turns), 2 * BLOCK):
        block, final = turns[at:at + 2 * BLOCK], at + 2 * BLOCK >= len(turns)
        following = {}
        for ends in (SOUND_ENDS,) if final else ((START,), (SYSTEM,), (USER,), (ASSISTANT,)):
            found = [(known, cheapest(block, s, ends)) for s, known in open_.items()]
            ways = [(cost + more, audit + letters) for (cost, audit), (more, letters) in found if more < NEVER]
            if ways:
                following[ends[0]] = min(ways)
        common = commonprefix([audit for _, audit in following.values()])
        done.append(common)
        open_ = {s: (cost, audit[len(common):]) for s, (cost, audit) in following.items()}
    cost, audit = min(open_.values())
    return cost, "".join(done) + audit


def with_faults(turns: DataFrame) -> DataFrame:
    """Turns with ``initial``, ``fault`` and ``line_key``, which is equal for equal role and text; no texts.

    ``fault`` is ``b`` for a turn without text, ``t`` for one that doesn't end a sentence, else ``k``.
    """
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return turns.select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"),
        F.when(end == "", "b").when(end.isin(".", "!", "?"), "k").otherwise("t").alias("fault"), line_key())


def line_key() -> Column:
    return F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("line_key")


def in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one partition, its turns in order; turns of equal number by role and text key."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "initial", "line_key")


PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of a sorted partition."""
    names = ["conv_id", *(c.split()[0] for c in PLAN.split(", "))]
    kinds, rows, letters = None, [], []
    current = line = first = last = None
    distinct = 0

    def closed() -> list:
        turns = "".join(letters)
        initials, faults = turns[::2], turns[1::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        gaps = 0 if first is None else last - first + 1 - distinct
        return [current, gaps, *(faults.count(f) for f in "bdt"), illegal, *repair(turns)]

    for batch in batches:
        kinds = batch.schema.field("conv_id").type
        for conversation, turn, initial, fault, key, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not letters or conversation != current:
                if letters:
                    rows.append(closed())
                current, line, first, last, distinct, letters = conversation, None, None, None, 0, []
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if fault != "b" and (again or line == (turn, key)):
                fault = "d"
            line = turn, key
            letters += initial or " ", fault
        if len(rows) > 1000:
            yield _table(names, kinds, rows)
            rows = []
    if letters:
        rows.append(closed())
        yield _table(names, kinds, rows)


def _table(names: list[str], kind: pa.DataType, rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True))
    kinds = [kind, *[pa.int64()] * (len(names) - 2), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults, edit cost and ``audit`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Each turn's first fault
    counts: blank, duplicate of an earlier role and text, or truncated.  ``gaps`` are
    missing turn numbers and ``illegal`` are neighbours that may not follow each other.
    """
    lines = with_faults(turns)
    repeated = (lines.groupBy("conv_id", "line_key")
                .agg(F.count("*").alias("times"), F.min("turn").alias("first_turn"),
                     F.bool_or(F.col("turn").isNull()).alias("unnumbered"))
                .where("times > 1").withColumnsRenamed({"conv_id": "of", "line_key": "of_key"}))
    later = F.col("turn").isNotNull() & (F.col("unnumbered") | (F.col("turn") > F.col("first_turn")))
    marked = lines.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("line_key") == F.col("of_key")), "left")
    marked = marked.select("conv_id", "turn", "initial", "fault", "line_key", F.coalesce(later, F.lit(False)).alias("again"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return in_order(marked).mapInArrow(_plans, f"conv_id {kind}, {PLAN}")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's audit, which stands before its turns."""
    audit, at, state, position = "", 0, START, 0
    for batch in batches:
        out: list[tuple] = []

        def add(conversation, edit: str, role: str, text: str, out=out) -> None:
            nonlocal state, position
            state = FOLLOWS[state, role[0]]
            out.append((conversation, position, edit, role, text))
            position += 1

        def insert(conversation) -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                add(conversation, "I", NEXT_ROLE[state], "")
                at += 1

        for conversation, plan, role, text in zip(
                *(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if plan is not None:
                audit, at, state, position = plan, 0, START, 0
            else:
                if audit[at] != "D":
                    add(conversation, audit[at], NEXT_ROLE[state] if audit[at] == "R" else role, text)
                at += 1
            insert(conversation)
        kinds = batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()
        columns = list(zip(*out, strict=True)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["conv_id", "position", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The sound conversations: ``conv_id``, ``position`` from 0, ``edit``, ``role`` and ``text`` of each turn.

    Deleted turns are left out; inserted ones have an empty text.  Rows of a conversation
    lie in one partition, in order.
    """
    rows = turns.select("conv_id", F.lit(1).alias("after"), "turn", F.left("role", F.lit(1)).alias("initial"),
                        line_key(), F.lit(None).cast("string").alias("audit"), "role", "text")
    heads = plans.select("conv_id", F.lit(0).alias("after"), "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()
    both = in_order(rows.unionByName(heads, allowMissingColumns=True), "after")
    return both.select("conv_id", "audit", "role", "text").mapInArrow(
        _edited, f"conv_id {kind}, position bigint, edit string, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines; a conversation can go on in the next batch."""
    digest, current, names, kind = None, None, ["of", "repaired_sha256"], None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conversation, position, role, text in zip(
                *(batch[c].to_pylist() for c in ("conv_id", "position", "role", "text")), strict=True):
            if position == 0:
                if digest:
                    done.append((current, digest.hexdigest()))
                digest, current = hashlib.sha256(), conversation
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], names)
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names)


def repair_report(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation.

    ``known`` lists the ``conv_id`` of conversations that must be reported even if no turn
    of theirs is left; these have no faults and an empty audit.  A null role or text is
    an empty one, null turn numbers come first, and a null ``conv_id`` is a conversation
    like any other.  Columns besides the four of a turn are left out.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    plans = materialize(repair_plans(turns), "conversation-plans")
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, plans).mapInArrow(_digests, f"of {kind}, repaired_sha256 string")
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    report = plans.join(digests, same, "left").drop("of")
    if known is not None:
        known = known.select(F.col("conv_id").alias("of")).distinct()
        report = known.join(report, same, "left").drop("conv_id").withColumnRenamed("of", "conv_id")
    numbers = [c.split()[0] for c in PLAN.split(", ") if c.endswith("bigint")]
    return report.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers),
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
