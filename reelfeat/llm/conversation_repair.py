"""Repair of conversations whose turns break the order of roles or are damaged.

A conversation is an optional system turn, then pairs of a user and an assistant
turn.  A generalised LR parser reads the turns of each conversation and may also
delete a turn, give it another role or insert an empty one, each at a price.  Its
stacks form a graph: after every turn, equal tops are merged and only the
cheapest way there goes on, of equally cheap ones that with the first edits in
alphabetical order.  Conversations stream through the parser, which hands on
edits as soon as all remaining stacks agree on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelfeat.llm.tables import WORD, settled

RETAG, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: A stack this much dearer than the cheapest can only lose: that one could insert up to two turns
#: to stand alike, and delete the one system turn that it may no longer keep.
BEHIND = 2 * INSERT + DELETE
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

# States of the parser.  An open pair is one top for every state that it can follow, with a link
# to each of these; the pair is reduced when its assistant turn comes, and the link says to what.
START, SYSTEM, TURNS, SYSTEM_TURNS, OPEN = range(5)
AFTER_PAIR = {START: TURNS, TURNS: TURNS, SYSTEM: SYSTEM_TURNS, SYSTEM_TURNS: SYSTEM_TURNS}
COMPLETE = {START, TURNS, SYSTEM_TURNS}

Top = tuple[int, int | None]               # state, and the state below an open pair
Frontier = tuple[tuple[Top, int, int], ...]  # top, cost above the cheapest, rank of its edits
BEGIN: Frontier = (((START, None), 0, 0),)


def shift(top: Top, role: str) -> Top | None:
    """The top after a turn of this role, reduced; None where the grammar has no such turn."""
    state, below = top
    if state == OPEN:
        return (AFTER_PAIR[below], None) if role == "a" else None
    if role == "u":
        return OPEN, state
    return (SYSTEM, None) if role == "s" and state == START else None


def _with_inserts(frontier: Frontier) -> dict[Top, tuple[int, int, str, int]]:
    """Every top within reach of inserted turns: cost, rank, edits since, and its origin."""
    ways = {top: (cost, rank, "", i) for i, (top, cost, rank) in enumerate(frontier)}
    queue = list(ways)
    while queue:
        top = queue.pop()
        cost, rank, edits, origin = ways[top]
        way = cost + INSERT, rank, edits + "I", origin
        for role in ROLES:
            after = shift(top, role)
            if after is not None and (after not in ways or way < ways[after]):
                ways[after] = way
                queue.append(after)
    return ways


@lru_cache(maxsize=None)  # the grammar has a few dozen frontiers, whatever the conversations
def advance(frontier: Frontier, turn: str) -> tuple[Frontier, tuple[tuple[int, str], ...]]:
    """Read one turn: the new frontier, and for each of its tops the origin and the edits.

    ``turn`` is the initial of its role, in upper case if truncated, or '-' if it must go.
    """
    role, extra = turn.lower(), TRUNCATED * turn.isupper()
    moved: dict[Top, tuple[int, int, str, int]] = {}
    for top, (cost, rank, edits, origin) in _with_inserts(frontier).items():
        steps = [(top, DELETE, "D")]
        if turn != "-":
            steps += [(shift(top, role), extra, "K")]
            steps += [(shift(top, other), RETAG + extra, "R") for other in ROLES]
        for after, price, edit in steps:
            way = cost + price, rank, edits + edit, origin
            if after is not None and (after not in moved or way < moved[after]):
                moved[after] = way
    least = min(way[0] for way in moved.values())
    moved = {top: way for top, way in moved.items() if way[0] <= least + BEHIND}
    order = sorted({way[1:3] for way in moved.values()})
    return (tuple((top, way[0] - least, order.index(way[1:3])) for top, way in moved.items()),
            tuple((way[3], way[2]) for way in moved.values()))


def _agreed(trails: list[list]) -> str:
    """Take the edits that all trails share off their beginning."""
    others = [set() for _ in trails[1:]]
    for seen, node in zip(others, trails[1:], strict=True):
        while node is not None:
            seen.add(id(node))
            node = node[0]
    node = trails[0]
    while node is not None and not all(id(node) in seen for seen in others):
        node = node[0]
    if node is None:
        return ""
    found, last = [], node
    while node is not None:
        found.append(node[1])
        node = node[0]
    last[:] = None, ""
    return "".join(reversed(found))


def cheapest_edits(turns: Iterable[str], pause: int = 4096) -> Iterator[str]:
    """Edits of a conversation in order, in pieces, as soon as they are certain."""
    frontier, trails, waiting, due = BEGIN, [[None, ""]], 0, pause
    for turn in turns:
        frontier, moves = advance(frontier, turn)
        trails = [[trails[origin], edits] for origin, edits in moves]
        waiting += 1
        if waiting >= due:
            edits = _agreed(trails)
            waiting -= len(edits) - edits.count("I")
            due = max(pause, 2 * waiting)
            yield edits
    ends = [way for (state, _), way in _with_inserts(frontier).items() if state in COMPLETE]
    _, _, edits, origin = min(ends)
    yield _agreed([[trails[origin], edits]])


def assess(turns: DataFrame) -> DataFrame:
    """Order and judge turns: (conv_id, place, turn, role, text, fault, illegal).

    A conversation's rows are taken by ``turn``, nulls first, then by role and text.
    ``fault`` is ``blank`` (no visible character), ``duplicate`` (role and text came before),
    ``truncated`` (does not end in ``.``, ``!`` or ``?``) or null; ``illegal`` marks rows that
    may not follow the one before.  Null roles and texts count as empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    end = F.substring(F.rtrim("text", F.lit(SPACE)), -1, 1)
    return (rows.withColumn("place", F.row_number().over(order).cast("long"))
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .withColumn("fault", F.when(~F.col("text").rlike(WORD), "blank")
                        .when(F.row_number().over(same) > 1, "duplicate")
                        .when(~end.isin(".", "!", "?"), "truncated")))


def _rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8192) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
                schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)],
            schema=schema)


def _by_conversation(frame: DataFrame, order: str) -> DataFrame:
    return frame.repartition("conv_id").sortWithinPartitions("conv_id", order)


def planned_edits(assessed: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: (conv_id, step, place, edit, new_role).

    ``place`` names the turn that an edit is about, null for inserted ones.
    """
    initial = F.substring("role", 1, 1)
    turn = (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .otherwise(F.when(initial.isin("s", "u", "a"), initial).otherwise("x")))
    read = assessed.select("conv_id", "place", F.when(F.col("fault") == "truncated", F.upper(turn))
                           .otherwise(turn).alias("read"))
    schema = T.StructType([assessed.schema["conv_id"], T.StructField("step", T.LongType()),
                           T.StructField("place", T.LongType()), T.StructField("edit", T.StringType()),
                           T.StructField("new_role", T.StringType())])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        made = pa.schema([("conv_id", first.schema.field(0).type), ("step", pa.int64()),
                          ("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])

        def edits() -> Iterator[tuple]:
            rows = _rows_of(_chain(first, batches))
            for conversation, own in groupby(rows, key=lambda r: r[0]):
                roles: list[str] = []  # of the turns read whose edits are not out yet

                def turns(own=own, roles=roles) -> Iterator[str]:
                    for _, _, read in own:
                        roles.append(read.lower())
                        yield read

                step, place, is_open = 0, 0, False
                for piece in cheapest_edits(turns()):
                    used = 0
                    for edit in piece:
                        role = None
                        if edit in "IR":
                            role = ROLES["a" if is_open else "u"]
                        if edit != "I":
                            place += 1
                            used += 1
                        if edit != "D":
                            is_open = (role or roles[used - 1])[0] == "u"
                        yield conversation, step, None if edit == "I" else place, edit, role
                        step += 1
                    del roles[:used]

        yield from _batches(edits(), made)

    return _by_conversation(read, "place").mapInArrow(plan, schema)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def repair(turns: DataFrame) -> DataFrame:
    """Repair every conversation at the least cost.

    Returns a row for every edit: (conv_id, step, edit, cost, turn, role, text, fault, illegal).
    In order of ``step``, rows whose ``edit`` is not ``D`` are the repaired conversation:
    kept (K), with a new role (R) or inserted (I, empty text, null ``turn``).  Blank and
    duplicate turns are deleted; truncated ones may stay, at a price.

    Rows with a null ``conv_id`` are one conversation.  Repeated rows are duplicates.  Texts
    and conversations may have any length.  Other columns are not kept.  An empty table gives an
    empty one.
    """
    assessed = settled(assess(turns), "conversation-repair")
    edits, a = planned_edits(assessed), assessed.withColumnsRenamed({"conv_id": "_id", "place": "_place"})
    price = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
             .when(F.col("edit") == "R", RETAG).otherwise(0))
    late = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    return edits.join(a, F.col("conv_id").eqNullSafe(F.col("_id"))
                      & (F.col("place") == F.col("_place")), "left").select(
        "conv_id", "step", "edit", (price + late).cast("long").alias("cost"), "turn",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "fault", F.coalesce("illegal", F.lit(False)).alias("illegal"))


def transcripts(repaired: DataFrame) -> DataFrame:
    """(conv_id, audit, repaired_sha256): all edits, and a digest of the repaired conversation.

    The digest is that of ``role:text`` lines.  Texts pass one by one, however long a conversation is.
    """
    schema = T.StructType([repaired.schema["conv_id"], T.StructField("audit", T.StringType()),
                           T.StructField("repaired_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        made = pa.schema([("conv_id", first.schema.field(0).type), ("audit", pa.string()),
                          ("repaired_sha256", pa.string())])

        def rows() -> Iterator[tuple]:
            for conversation, own in groupby(_rows_of(_chain(first, batches)), key=lambda r: r[0]):
                found, audit, joint = hashlib.sha256(), bytearray(), b""
                for _, _, edit, line in own:
                    audit += edit.encode()
                    if edit != "D":
                        found.update(joint + line.encode())
                        joint = b"\n"
                yield conversation, audit.decode(), found.hexdigest()

        yield from _batches(rows(), made)

    line = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    return _by_conversation(repaired.select("conv_id", "step", "edit", line.alias("line")),
                            "step").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of ``conversations`` (conv_id), and what its repair cost.

    Counts missing turn numbers (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns and
    ``illegal`` neighbours, then gives ``cost``, ``audit`` and ``repaired_sha256``.  A
    conversation without turns has zeros, no edits and the digest of no text.
    """
    repaired = settled(repair(turns), "conversation-repair")

    def number(condition: Column) -> Column:
        return F.count_if(condition)

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[number(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        number(F.col("illegal")).alias("illegal"), F.sum("cost").alias("cost"))
    found = counts.join(transcripts(repaired).withColumnRenamed("conv_id", "_other"),
                        F.col("conv_id").eqNullSafe(F.col("_other"))).drop("_other")
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    columns = [c for c in found.columns if c != "conv_id"]
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in columns])
