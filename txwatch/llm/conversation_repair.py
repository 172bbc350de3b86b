"""Cheapest repair of damaged conversations, so that roles alternate again.

A repaired conversation may open with one system turn; then user and assistant
take turns, and an assistant has the last word.  Its turns are kept, given
another role or deleted, and empty turns are inserted.  Each conversation spans
a lattice of edits: a node is a number of turns read and the role written last,
an edge one edit with its cost.  Dijkstra's algorithm runs from both ends of
the lattice until the two searches have met at every node that lies on a
cheapest path; of these paths the one whose edits' letters come first is taken.

Planning needs one byte and one hash per turn, not its text.  The texts are
then read once in order, each conversation behind its plan, and never gathered.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txwatch.llm.common import WORD, stored

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# What was written last: nothing, a system, user or assistant turn, and what may follow it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
COMPLETE = (START, ASSISTANT)
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(role: int, fault: int) -> list[tuple[str, int, int, int, int]]:
    """Edits of one turn as (letter, state before, state after, turns read, cost)."""
    edits = [(DELETE, s, s, 1, DELETE_COST) for s in FOLLOWS]
    edits += [(INSERT, s, t, 0, INSERT_COST) for s in FOLLOWS for t in FOLLOWS[s] if t in ROLES]
    if fault in (FINE, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        edits += [(KEEP, s, role, 1, extra) for s in FOLLOWS if role in FOLLOWS[s]]
        edits += [(REROLE, s, t, 1, REROLE_COST + extra) for s in FOLLOWS for t in FOLLOWS[s] if t in ROLES]
    return sorted(edits)


_EDITS = [_edits(role, fault) for role in range(4) for fault in range(4)]
#: Behind the last turn only insertions are left.
_AT_END = [edit for edit in _EDITS[0] if edit[0] == INSERT]


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Least cost of a repair, and the first of its edit strings in ASCII order.

    A turn is one byte: 4 x its role (0 if none of the three) + its fault.
    Insertions stand before the next turn's own edit.
    """
    n = len(turns)

    def onward(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        for letter, before, after, read, cost in _EDITS[turns[at]] if at < n else _AT_END:
            if before == state:
                yield letter, (at + read) * 4 + after, cost

    def backward(node: int) -> Iterator[tuple[str, int, int]]:
        at, state = divmod(node, 4)
        for letter, before, after, read, cost in (_EDITS[turns[at - 1]] if at else ()):
            if after == state and read:
                yield letter, (at - 1) * 4 + before, cost
        for letter, before, after, _, cost in _AT_END:
            if after == state:
                yield letter, at * 4 + before, cost

    ends = [n * 4 + state for state in COMPLETE]
    costs = [{START: 0}, dict.fromkeys(ends, 0)]
    heaps = [[(0, START)], [(0, end) for end in ends]]
    least = 0 if n == 0 else inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        own, other = costs[side], costs[1 - side]
        cost, node = heapq.heappop(heaps[side])
        if cost > own[node]:
            continue
        for _, reached, step in (backward if side else onward)(node):
            if cost + step < own.get(reached, inf):
                own[reached] = cost + step
                heapq.heappush(heaps[side], (cost + step, reached))
                least = min(least, cost + step + other.get(reached, inf))
    # Nodes from which a cheapest path leads to a crossing of the two searches.
    ahead, behind = costs
    useful = {node for node, cost in ahead.items() if cost + behind.get(node, inf) == least}
    open_nodes = list(useful)
    while open_nodes:
        node = open_nodes.pop()
        for _, earlier, step in backward(node):
            if earlier not in useful and ahead.get(earlier, inf) + step == ahead[node]:
                useful.add(earlier)
                open_nodes.append(earlier)
    # An edit string leads to one node only, so the first fitting letter at each node gives the first string.
    audit, node, spent = [], START, 0
    while spent < least or node not in ends:
        for letter, reached, step in onward(node):
            if spent + step + behind.get(reached, inf) == least or (reached in useful and spent + step == ahead[reached]):
                audit.append(letter)
                node, spent = reached, spent + step
                break
    return least, "".join(audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _plans(schema: pa.Schema):
    def plan(turns: Iterator[tuple]) -> tuple:
        numbers, hashes, found = [], [], bytearray()
        for _, number, key, role, fault in turns:
            if number is not None and (not numbers or numbers[-1] != number):
                numbers.append(number)
            hashes.append(key)
            found.append(4 * INITIALS.get(role, 0) + fault)
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        codes = np.frombuffer(bytes(found), np.uint8).copy()
        again = np.ones(len(codes), bool)
        again[np.unique(np.array(hashes, np.int64), return_index=True)[1]] = False
        codes[again & (codes % 4 != BLANK)] |= DUPLICATE
        role, fault = codes // 4, codes % 4
        pair = role[:-1] * 4 + role[1:]
        legal = np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        count = [int((fault == kind).sum()) for kind in (BLANK, DUPLICATE, TRUNCATED)]
        return gaps, *count, int((~legal).sum()), *cheapest_edits(codes.tobytes())

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=itemgetter(0))
        yield from _batches(((conversation, *plan(turns)) for conversation, turns in groups), schema)

    return plans


def _prepared(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` without nulls in the last two, and the hash that tells equal turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("key"))


def _fault(text: Column) -> Column:
    finished = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(~text.rlike(WORD), BLANK).when(finished, FINE).otherwise(TRUNCATED)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``conv_id, turn, role, text``.

    Turns are read by number, nulls first, then by role and text hash.  The
    first fault of a turn counts: ``blank`` (no word), ``duplicate`` (role and
    text seen earlier), ``truncated`` (no full stop, exclamation or question
    mark at the end).  ``gaps`` counts missing turn numbers, ``illegal``
    neighbours whose roles may not follow each other, and ``audit`` lists the
    edits.  A null text is blank, a null role fits nowhere, and turns without
    ``conv_id`` are one conversation.  Other columns are not read.
    """
    facts = _prepared(turns).select("conv_id", "turn", "key", F.left("role", F.lit(1)).alias("initial"), "role", _fault(F.col("text")).alias("fault"))
    ordered = facts.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "key")
    shape = StructType([facts.schema["conv_id"], *StructType.fromDDL(PLAN)])
    return ordered.select("conv_id", "turn", "key", "initial", "fault").mapInArrow(_plans(to_arrow_schema(shape)), shape)


def _repair(schema: pa.Schema):
    def repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
        conversation, _, audit = next(turns)
        state, place = START, 0
        for edit in audit:
            role, text = (None, "") if edit == INSERT else next(turns)[1:]
            if edit == DELETE:
                continue
            if edit != KEEP:
                state = next(s for s in FOLLOWS[state] if s in ROLES)
                role = ROLES[state]
            else:
                state = INITIALS[role[0]]
            place += 1
            yield conversation, place, role, text

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=itemgetter(0))
        yield from _batches((row for _, turns in groups for row in repaired(turns)), schema)

    return repair


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations as ``conv_id, place`` (from 1), ``role, text``.

    A conversation's rows follow each other in order in one partition.
    """
    texts = _prepared(turns).withColumn("is_turn", F.lit(1))
    headers = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"),
                           F.lit(0).cast("long").alias("key"), F.lit(0).alias("is_turn"))
    ordered = texts.unionByName(headers).repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "key")
    shape = StructType([texts.schema["conv_id"], *StructType.fromDDL("place long, role string, text string")])
    return ordered.select("conv_id", "role", "text").mapInArrow(_repair(to_arrow_schema(shape)), shape)


def text_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``digest``: SHA-256 of the lines ``role:text`` of each repaired conversation, read in order."""
    shape = StructType([repaired.schema["conv_id"], *StructType.fromDDL("digest string")])
    schema = to_arrow_schema(shape)

    def digest(turns: Iterator[tuple]) -> str:
        state = sha256()
        for _, place, role, text in turns:
            state.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
        return state.hexdigest()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((c, digest(turns)) for c, turns in groupby(_rows(batches), key=itemgetter(0))), schema)

    return repaired.mapInArrow(digests, shape)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The plan of every row of ``conversations`` (``conv_id``) and ``repaired_sha256``, the digest of its repaired text.

    Conversations that have no turns have no faults and an empty text.
    """
    plans = stored(repair_plans(turns), "repair-plans")
    digests = text_digests(repaired_turns(turns, plans))
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    found = plans.join(digests.select(F.col("conv_id").alias("repaired"), "digest"), F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    names = [field.name for field in StructType.fromDDL(PLAN)]
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"), *(F.coalesce(n, F.lit("" if n == "audit" else 0)).alias(n) for n in names),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
