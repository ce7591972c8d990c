"""Repair the structure of chat conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn.  Turns may be kept (K), given another role (R), deleted (D) or
inserted without text (I); each edit has a cost, and of the cheapest ways the one whose
edits spell the first word in ASCII order is taken, the audit.

Costs come from a dynamic program over turns and roles, for many conversations at once.
The edits that cheapest ways can take are then ranked by what they spell: ranks of words
of 2**k edits and pointers to what follows them give ranks of words twice as long, until
the ranks cover whole audits.  The least path is read off through the same pointers.  In
a given state no two edits of one kind lead to different states, so a word belongs to one
path only.

Turns are dealt out by range, so a conversation of any length is shared by tasks.  For the
piece that a task has, the cost of leaving it in each state follows from the later pieces,
and the state it is entered in from the earlier ones; the driver sees a few numbers for
each task, never a turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souqline.session import shared_dir

# Turns that one task sorts.
TASK_TURNS = 1 << 17
# Turns whose conversations are repaired together.
BATCH_TURNS = 1 << 14

EDITS = "DIKR"
DELETE, INSERT, KEEP, RENAME = range(4)
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
# For leaving a turn that was cut off in the conversation.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

# States: nothing yet, then after a system, user or assistant turn.  Initials of roles have the same numbers, others 0.
ROLES = ("", "system", "user", "assistant")
# The state after an inserted or renamed turn, and after a kept one of each initial (-1: not allowed).
_ADDED = np.array([2, 2, 3, 2])
_KEPT = np.array([[-1, 1, 2, -1], [-1, -1, 2, -1], [-1, -1, -1, 3], [-1, -1, 2, -1]])
# Least cost of ending in each state, by inserting what is missing.
_ENDING = np.array([0, 2, 1, 0]) * COST[INSERT]
_FAR = 1 << 40

_SPACES = " \t\n\x0b\x0c\r"


@dataclass
class Link:
    """What a task knows of the neighbours of its first and last conversation."""

    entry: int = 0  # state in which the first one is entered
    before: int = -1  # initial of the turn before it, if it began in another task
    ending: np.ndarray | None = None  # costs from each state on if the last one goes on in another task


def _ways(after: np.ndarray, initials: np.ndarray, faults: np.ndarray) -> list[np.ndarray]:
    """Cost of deleting, keeping and renaming turns in each state, given the least costs after them."""
    extra = np.select([faults == TRUNCATED, faults > 0], [TRUNCATED_COST, _FAR], 0)[:, None]
    target = _KEPT[:, initials].T
    kept = np.where(target >= 0, np.take_along_axis(after, np.maximum(target, 0), 1), _FAR)
    return [after + COST[DELETE], kept + extra + COST[KEEP], after[:, _ADDED] + extra + COST[RENAME]]


def least_costs(initials: np.ndarray, faults: np.ndarray, offsets: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Least cost from before each turn, and after the last one, to the end, by state.

    ``offsets`` cut the turns into pieces, ``endings`` holds the costs after each piece.
    Step k handles the k-th turn from the end of all pieces that have one.
    """
    pieces = np.arange(len(endings))
    costs = np.full((len(initials) + len(endings), 4), _FAR)
    costs[offsets[1:] + pieces] = endings
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    for back in range(1, sizes.max(initial=0) + 1):
        own = order[:np.searchsorted(-sizes[order], -back, side="right")]
        turn = offsets[own + 1] - back
        least = np.minimum.reduce(_ways(costs[turn + own + 1], initials[turn], faults[turn]))
        costs[turn + own] = np.minimum.reduce([least, least[:, _ADDED] + COST[INSERT], least[:, _ADDED[_ADDED]] + 2 * COST[INSERT]])
    return costs


def least_paths(initials: np.ndarray, faults: np.ndarray, offsets: np.ndarray, costs: np.ndarray, entries: np.ndarray,
                ended: np.ndarray) -> tuple[np.ndarray, ...]:
    """Piece, turn, state before and kind of each edit of the least audits, and the state each piece is left in.

    ``entries`` are the states before each piece; where ``ended`` is false, the piece goes on elsewhere.
    """
    pieces = np.arange(len(entries))
    nodes = np.arange(len(costs))
    piece = np.repeat(pieces, np.diff(offsets) + 1)
    states = np.arange(4)
    # Optimal edits of each node (place and state), and the node each of them leads to.
    optimal = np.zeros((len(nodes), 4, 4), bool)
    ahead = np.repeat(nodes * 4, 16).reshape(-1, 4, 4) + states[None, :, None]
    last = np.zeros(len(nodes), bool)
    last[offsets[1:] + pieces] = True
    inner = nodes[~last]
    for kind, cost in zip((DELETE, KEEP, RENAME), _ways(costs[inner + 1], initials, faults)):
        optimal[inner, :, kind] = cost == costs[inner]
    optimal[:, :, INSERT] = (costs[:, _ADDED] + COST[INSERT] == costs) & (~last | ended[piece])[:, None]
    optimal &= (costs < _FAR)[:, :, None]
    ahead[:, :, INSERT] = nodes[:, None] * 4 + _ADDED
    ahead[:, :, DELETE] += 4
    ahead[:, :, RENAME] = (nodes[:, None] + 1) * 4 + _ADDED
    ahead[inner, :, KEEP] = (inner[:, None] + 1) * 4 + np.maximum(_KEPT[:, initials].T, 0)

    # A node without edits ends the path: it has one that leads back to it and ranks first.
    optimal, ahead = optimal.reshape(-1, 4), ahead.reshape(-1, 4)
    final = ~optimal.any(axis=1)
    ahead[final, 0] = np.flatnonzero(final)
    rank = np.where(optimal, np.arange(1, 5), np.iinfo(np.int64).max)
    rank[final, 0] = 0
    rank, end = rank.ravel(), ahead.ravel().copy()
    edits = np.flatnonzero(optimal.ravel() | (rank == 0))
    best = lambda: np.arange(len(final)) * 4 + rank.reshape(-1, 4).argmin(axis=1)
    following = []  # at k: the edit that stands 2**k edits later
    while True:
        later = np.zeros(len(rank), np.int64)
        later[edits] = best()[end[edits]]
        following.append(later)
        if final[end[edits]].all():
            break
        _, rank[edits] = np.unique(rank[edits] * (len(rank) + 5) + rank[later[edits]], return_inverse=True)
        end[edits] = end[later[edits]]

    path = best()[(offsets[:-1] + pieces) * 4 + entries]
    owner, place = pieces, np.zeros(len(path), np.int64)
    for k in reversed(range(len(following))):
        going = ~final[path // 4]
        path, owner, place = path[going], owner[going], place[going]
        path, owner, place = np.append(path, following[k][path]), np.append(owner, owner), np.append(place, place + (1 << k))
    going = ~final[path // 4]
    path, owner, place = path[going], owner[going], place[going]
    order = np.lexsort((place, owner))
    path, owner = path[order], owner[order]
    exits = entries.copy()
    exits[owner] = ahead.ravel()[path] % 4  # the last edit of a piece is written last
    return owner, path // 16 - owner, path // 4 % 4, path % 4, exits


def _runs(ids: pa.Array) -> np.ndarray:
    """Offsets of the runs of equal ids."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.concatenate([[0], np.flatnonzero(codes[1:] != codes[:-1]) + 1, [len(codes)]]) if len(codes) else np.zeros(1, np.int64)


def _outer_pieces(measure: Callable) -> Callable:
    """Values that ``measure`` finds for the first and the last conversation of each task."""
    def outer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        cuts = _runs(rows.column("conv_id").combine_chunks())
        initials, faults = (rows.column(c).to_numpy().astype(np.int64) for c in ("initial", "fault"))
        part = rows.column("part")[0].as_py()
        for first, last, (a, b) in {(a == 0, b == len(initials), (int(a), int(b))) for a, b in ((cuts[0], cuts[1]), (cuts[-2], cuts[-1]))}:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([bool(first)]), pa.array([bool(last)]), rows.column("conv_id").chunk(0).slice(a, 1),
                 pa.array([int(initials[b - 1])]), pa.array([measure(part, initials[a:b], faults[a:b]).ravel().tolist()], pa.list_(pa.int64()))],
                names=["part", "first", "last", "conv_id", "initial", "found"])
    return outer


def _crossing_costs(part: int, initials: np.ndarray, faults: np.ndarray) -> np.ndarray:
    """Least cost from each state before a piece to each state after it."""
    ends = np.where(np.eye(4, dtype=bool), 0, _FAR)
    offsets = np.arange(5) * len(initials)
    return least_costs(np.tile(initials, 4), np.tile(faults, 4), offsets, ends)[offsets[:-1] + np.arange(4)].T


def _exits(links) -> Callable:
    """The state that a piece which goes on is left in, by the state it is entered in."""
    def exits(part: int, initials: np.ndarray, faults: np.ndarray) -> np.ndarray:
        link = links.value.get(part)
        if link is None or link.ending is None:
            return np.arange(4)
        offsets = np.arange(5) * len(initials)
        initials, faults = np.tile(initials, 4), np.tile(faults, 4)
        costs = least_costs(initials, faults, offsets, np.tile(link.ending, (4, 1)))
        return least_paths(initials, faults, offsets, costs, np.arange(4), np.zeros(4, bool))[-1]
    return exits


def _link_tasks(ordered: DataFrame) -> dict[int, Link]:
    """What tasks must know of each other, from the outer conversations of each."""
    spark = ordered.sparkSession
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    schema = f"part int, first boolean, last boolean, conv_id {id_type}, initial long, found array<long>"
    codes = ordered.select("part", "conv_id", "initial", "fault")
    outer = lambda measure: sorted(codes.mapInArrow(_outer_pieces(measure), schema).collect(), key=lambda r: (r.part, not r.first))
    found = outer(_crossing_costs)
    links = {r.part: Link() for r in found}
    joined = [(a, b) for a, b in zip(found, found[1:]) if a.part != b.part and a.conv_id == b.conv_id]
    if not joined:
        return links
    # From the last task back: the least costs of what follows.
    for here, following in reversed(joined):
        ending = links[following.part].ending if following.last and links[following.part].ending is not None else _ENDING
        links[here.part].ending = (np.array(following.found).reshape(4, 4) + ending).min(axis=1)
    # And forward: the states in which pieces are entered.
    exits = {(r.part, r.first): r.found for r in outer(_exits(spark.sparkContext.broadcast(links)))}
    for here, following in joined:
        entry = links[here.part].entry if here.first else 0
        links[following.part].entry = exits[here.part, here.first][entry]
        links[following.part].before = here.initial
    return links


def _repair(links) -> Callable:
    def repair(rows: pa.Table, first: bool, last: bool) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        link = links.value[rows.column("part")[0].as_py()]
        offsets = _runs(rows.column("conv_id").combine_chunks())
        pieces = len(offsets) - 1
        initials, faults = (rows.column(c).to_numpy().astype(np.int64) for c in ("initial", "fault"))
        entries, ended, endings = np.zeros(pieces, np.int64), np.ones(pieces, bool), np.tile(_ENDING, (pieces, 1))
        before = np.append(-1, initials[:-1])
        before[offsets[:-1]] = -1
        if first:
            entries[0], before[0] = link.entry, link.before
        if last and link.ending is not None:
            ended[-1], endings[-1] = False, link.ending
        costs = least_costs(initials, faults, offsets, endings)
        owner, turn, state, kind, exits = least_paths(initials, faults, offsets, costs, entries, ended)
        cost = costs[offsets[:-1] + np.arange(pieces), entries] - np.where(ended, 0, endings[np.arange(pieces), exits])

        illegal = (before >= 0) & ~np.isin(before * 4 + initials, [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])
        total = lambda which: pa.array(np.add.reduceat(which.astype(np.int64), offsets[:-1]))
        cuts = lambda owners: pa.array(np.searchsorted(owners, np.arange(pieces + 1)).astype(np.int32))
        letters = np.frombuffer(EDITS.encode(), np.uint8)[kind]
        audit = pa.StringArray.from_buffers(pieces, cuts(owner).buffers()[1], pa.py_buffer(letters.tobytes()))
        stays = kind != DELETE
        owner, turn, state, kind = owner[stays], turn[stays], state[stays], kind[stays]
        source = pa.array(np.where(kind == INSERT, 0, turn), mask=kind == INSERT)
        added = pa.array(ROLES).take(pa.array(_ADDED[state]))
        column = lambda name: rows.column(name).combine_chunks().take(source)
        turns = pa.StructArray.from_arrays([column("turn"), pc.if_else(pa.array(kind == KEEP), column("role"), added), pc.fill_null(column("text"), "")],
                                           names=["turn", "role", "text"])
        return pa.RecordBatch.from_arrays(
            [rows.column("conv_id").combine_chunks().take(pa.array(offsets[:-1])), rows.column("part").combine_chunks().take(pa.array(offsets[:-1])),
             *[total(faults == fault) for fault in (BLANK, DUPLICATE, TRUNCATED)], total(illegal), pa.array(cost), audit,
             pa.ListArray.from_arrays(cuts(owner), turns)],
            names=["conv_id", "piece", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, first = [], 0, True
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= BATCH_TURNS:
                rows = pa.Table.from_batches(held)
                cut = int(_runs(rows.column("conv_id").combine_chunks())[-2])
                if cut:
                    yield repair(rows.slice(0, cut), first, False)
                    held, size, first = rows.slice(cut).to_batches(), size - cut, False
        if size:
            yield repair(pa.Table.from_batches(held), first, True)
    return repair_all


def repair_pieces(turns: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """Repaired turns by conversation and ``piece``.

    Takes the same rows as :func:`repair_conversations` and returns its columns but for
    ``gaps``.  A conversation that several tasks share has a row for each, in order of ``piece``.
    """
    spark = turns.sparkSession
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    firsts = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("turn", "row")).alias("first")).select(F.col("first.row").alias("row"), F.lit(True).alias("new"))
    ending = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = (F.when(ending == "", BLANK).when(F.col("new").isNull(), DUPLICATE)
             .when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(0))
    initial = F.greatest(F.lit(0), F.array_position(F.array(*[F.lit(r[:1]) for r in ROLES]), F.left("role", F.lit(1))) - 1)
    # Long texts are compared by how they begin, so that the sampled range bounds stay small.
    keys = ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text"), "row"]
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // task_turns))
    ordered = (rows.join(firsts, "row", "left").withColumn("fault", fault).withColumn("initial", initial.cast("int")).drop("new").checkpoint()
               .repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("row")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    links = spark.sparkContext.broadcast(_link_tasks(ordered))
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_repair(links), f"conv_id {id_type}, piece int, blank long, duplicate long, truncated long, illegal long, "
                                              "cost long, audit string, repaired array<struct<turn:long,role:string,text:string>>")


def repair_conversations(turns: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` needs conv_id, turn (integer), role and text; other columns are ignored.
    Rows are taken by turn, nulls first; those of one turn by role and text.  The first
    fault of a row counts: blank, duplicate (role and text occurred before) or truncated
    (does not end in ``. ! ?``).  Blank and duplicate rows must be deleted.  Returns
    conv_id, gaps (turn numbers that are missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each other),
    cost, audit (an edit's initial each) and repaired (turn, null if inserted; role; text).
    A null role or text is empty; rows without a conv_id are one conversation.
    ``task_turns`` does not change the result.
    """
    counted = ["blank", "duplicate", "truncated", "illegal", "cost"]
    pieces = (repair_pieces(turns, task_turns).groupBy("conv_id")
              .agg(*[F.sum(c).alias(c) for c in counted], F.sort_array(F.collect_list(F.struct("piece", "audit", "repaired"))).alias("pieces")))
    gaps = (turns.select("conv_id", F.col("turn").cast("long")).distinct().groupBy("conv_id")
            .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
            .withColumnRenamed("conv_id", "own"))
    return pieces.join(gaps, F.col("conv_id").eqNullSafe(F.col("own"))).select(
        "conv_id", "gaps", *counted, F.array_join("pieces.audit", "").alias("audit"), F.flatten("pieces.repaired").alias("repaired"))
