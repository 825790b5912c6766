"""Repair broken conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs
of user and assistant turns. While its turns are read, it is in one of four
states: nothing yet, after system, after user, after assistant. So the costs of
all ways to repair a part fit in four numbers.

The cheapest edits are found by halving: the costs from the front and from the
back meet in the middle, which tells the state there, and each half is solved
alone. Memory stays linear in the number of turns, at one byte each.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
FAULTS = ["", "blank", "duplicate", "truncated"]  # by their number, in a kind of turn
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # states, named for the last turn
INITIALS = "?sua"  # of the role that leads to a state; "?" is any other role
AFTER = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # where an added turn leads
NEVER = 99  # more than any difference between two states
SPACE = r"\x20\x09-\x0D"

Vector = tuple[tuple[int, int], ...]


@lru_cache(maxsize=None)
def moves(kind: int) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits): the best way between two states over a turn of this ``kind``.

    New turns are inserted ahead of a turn. So the edits end with that of the
    turn itself, and none are the beginning of others.
    """
    role, fault = divmod(kind, len(FAULTS))
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, cost, edits = start, 0, ""
        for _ in range(3):
            ways = [(state, DELETE, 0)]
            if FAULTS[fault] in ("", "truncated"):
                extra = TRUNCATED_COST if fault else 0
                ways.append((AFTER[state], REROLE, extra))
                if role == AFTER[state] or (role, state) == (SYSTEM, NOTHING):
                    ways.append((role, KEEP, extra))
            for end, edit, extra in ways:
                way = cost + COST[edit] + extra, edits + edit
                best[start, end] = min(best.get((start, end), way), way)
            state, cost, edits = AFTER[state], cost + COST[INSERT], edits + INSERT
    return [(start, end, *way) for (start, end), way in best.items()]


# What is missing at the end, by state: cost and edits.
ENDINGS = [(0, ""), (2 * COST[INSERT], 2 * INSERT), (COST[INSERT], INSERT), (0, "")]


@lru_cache(maxsize=None)
def _forward(vector: Vector, kind: int) -> tuple[int, Vector]:
    """Costs after one more turn, less their minimum, which comes first; equal costs go by the order of the edits."""
    best: dict[int, tuple[int, int, str]] = {}
    for start, end, cost, edits in moves(kind):
        before, rank = vector[start]
        if before < NEVER:
            way = before + cost, rank, edits
            best[end] = min(best.get(end, way), way)
    order = sorted(way[1:] for way in best.values())
    least = min(way[0] for way in best.values())
    return least, tuple((best[s][0] - least, order.index(best[s][1:])) if s in best else (NEVER, 0) for s in range(4))


@lru_cache(maxsize=None)
def _backward(costs: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs from before a turn to the end, less their minimum."""
    out = [NEVER] * 4
    for start, end, cost, _ in moves(kind):
        out[start] = min(out[start], costs[end] + cost)
    return tuple(min(c - min(out), NEVER) for c in out)


def _from_front(kinds: bytes, first: int, last: int, state: int) -> tuple[int, Vector]:
    total, vector = 0, tuple((0 if s == state else NEVER, 0) for s in range(4))
    for k in range(first, last):
        least, vector = _forward(vector, kinds[k])
        total += least
    return total, vector


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones the first in ASCII order.

    ``kinds`` has for each turn its role's number in ``INITIALS`` times four plus its fault's in ``FAULTS``.
    """
    total, vector = _from_front(kinds, 0, len(kinds), NOTHING)
    last = min(range(4), key=lambda s: (vector[s][0] + ENDINGS[s][0], vector[s][1], ENDINGS[s][1]))
    edits: list[str] = []
    parts = [(0, len(kinds), NOTHING, last)] if kinds else []
    while parts:
        first, end, start, goal = parts.pop()
        if end - first == 1:
            edits.append(next(e for a, b, _, e in moves(kinds[first]) if (a, b) == (start, goal)))
            continue
        middle = (first + end) // 2
        _, front = _from_front(kinds, first, middle, start)
        back = tuple(0 if s == goal else NEVER for s in range(4))
        for k in range(end - 1, middle - 1, -1):
            back = _backward(back, kinds[k])
        state = min((s for s in range(4) if front[s][0] < NEVER and back[s] < NEVER), key=lambda s: (front[s][0] + back[s], front[s][1]))
        parts += [(middle, end, state, goal), (first, middle, start, state)]
    return total + vector[last][0] + ENDINGS[last][0], "".join(edits) + ENDINGS[last][1]


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with NULLs replaced by a space and the columns that order them within a conversation."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
            .withColumn("_h", F.xxhash64("role", "text")).withColumn("_g", F.hash("text", "role")))


ORDER = ["turn", "role", "_h", "_g"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and the cheapest edits.

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the least and
    the greatest; ``blank``, ``duplicate`` and ``truncated``, turns by their first
    fault; ``illegal``, neighbours whose roles may not follow each other;
    ``cost`` and ``edits``. Turns are taken by ``turn``, NULLs first, equal ones by
    role and text hash. NULL roles and texts count as a space, a NULL
    ``conv_id`` is a conversation like others, and other columns are ignored.
    Only a few bytes of each turn are moved; a conversation is read as a stream.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", *FAULTS[1:], "illegal", "cost")), ("edits", pa.string())])
    copies = Window.partitionBy("conv_id", "_h", "_g").orderBy("turn")
    fault: Column = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), 1).when(F.col("_copy") > 1, 2)
                     .when(~F.col("_ends"), 3).otherwise(0))
    role = sum((F.when(F.col("role").startswith(INITIALS[s]), s).otherwise(0) for s in (SYSTEM, USER, ASSISTANT)), F.lit(0))
    narrow = (_ordered(turns).withColumn("_ends", F.col("text").rlike(rf"[.!?][{SPACE}]*\z"))
              .withColumn("text", F.when(F.col("text").rlike(f"[^{SPACE}]"), "x").otherwise(""))
              .withColumn("_role", role.cast("int")).withColumn("_copy", F.row_number().over(copies))
              .select("conv_id", *ORDER, (F.col("_role") * len(FAULTS) + fault).alias("kind")))

    def plan(batches):
        def row():
            roles = [INITIALS[k // len(FAULTS)] for k in kinds]
            faults = [k % len(FAULTS) for k in kinds]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            return (conversation, gaps, *(faults.count(k) for k in (1, 2, 3)), illegal, *cheapest_edits(bytes(kinds)))

        conversation, kinds, numbers = None, bytearray(), None
        for batch in batches:
            out = []
            for conv_id, turn, kind in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "kind"))):
                if kinds and conv_id != conversation:
                    out.append(row())
                    kinds, numbers = bytearray(), None
                conversation = conv_id
                kinds.append(kind)
                if turn is not None:
                    least, most, different = numbers or (turn, turn, 1)
                    numbers = least, turn, different + (turn != most)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        if kinds:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row(), schema)], schema=schema)

    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER).mapInArrow(
        plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, edit``: the repaired conversations, numbered from 0.

    ``plans`` are those of :func:`plan_repairs` for the same ``turns``. Inserted
    turns have an empty text. The turns of a conversation follow each other in
    one partition, in order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
    names = {USER: "user", ASSISTANT: "assistant"}
    rows = _ordered(turns).withColumn("edits", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "edits"), allowMissingColumns=True)

    def repair(batches):
        conversation, edits, at, state, made = None, "", 0, NOTHING, 0
        for batch in batches:
            out = []

            def insert():
                nonlocal at, state, made
                while edits[at:at + 1] == INSERT:
                    state, at = AFTER[state], at + 1
                    out.append((conversation, made, names[state], "", INSERT))
                    made += 1

            for conv_id, role, text, plan in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text", "edits"))):
                if plan is not None:
                    conversation, edits, at, state, made = conv_id, plan, 0, NOTHING, 0
                    insert()
                    continue
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    state = AFTER[state] if edit == REROLE else INITIALS.index(role[0])
                    out.append((conversation, made, names[state] if edit == REROLE else role, text, edit))
                    made += 1
                insert()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("edits").desc_nulls_last(), *ORDER)
            .mapInArrow(repair, "conv_id long, turn long, role string, text string, edit string"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, read as a stream from :func:`repaired_turns`."""
    def digest(batches):
        schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
        conversation, state = None, None
        for batch in batches:
            done = []
            for conv_id, turn, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text"))):
                if turn == 0:
                    if state:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, hashlib.sha256()
                state.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([state.hexdigest()])], schema=schema)

    return repaired.mapInArrow(digest, "conv_id long, sha256 string")
