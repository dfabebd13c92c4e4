"""Repair of conversation structure at the least cost.

A sound conversation has an optional system turn, then user and assistant turns in
pairs. Turns are kept, given another role, deleted or inserted; a Viterbi search finds
the cheapest edits. A conversation may be of any length, so it is cut into chunks that
are searched in parallel. Costs run backwards from each chunk's end, where the costs of
what follows are first guessed. Fix-up passes repeat a chunk with the costs found after
it, until these differ from the assumed ones by a constant only: then its choices are
final. Each chunk is then traced forwards along the stitched costs.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
# Costs after the last turn, by state: what is missing to a whole pair is inserted.
_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
_SPACES = " \t\n\x0b\f\r"
EDITS = "conv_id long, chunk int, place long, edit string, fault string, turn long, old_role string, role string, text string"
_Costs = tuple[int, ...]


def _moves(state: int, role: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of every way to pass a turn with this role initial."""
    yield DELETE, DELETE_COST, state
    if fault not in (BLANK, DUPLICATE):
        more = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == "s" and state == _START:
            yield KEEP, more, _SYSTEM
        elif role == _ROLES[_NEXT[state]][0]:
            yield KEEP, more, _NEXT[state]
        yield REROLE, REROLE_COST + more, _NEXT[state]


@lru_cache(maxsize=None)
def _before(role: str, fault: str | None, after: _Costs) -> tuple[_Costs, int]:
    """Least costs from before a turn, by state, less their minimum, and that minimum."""
    passed = [min(cost + after[to] for _, cost, to in _moves(state, role, fault)) for state in range(4)]
    costs = [min(passed[s], INSERT_COST + passed[_NEXT[s]], 2 * INSERT_COST + passed[_NEXT[_NEXT[s]]]) for s in range(4)]
    return tuple(c - min(costs) for c in costs), min(costs)


@lru_cache(maxsize=None)
def _choice(role: str, fault: str | None, after: _Costs, state: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and with a turn, and the state after it."""
    costs, least = _before(role, fault, after)
    ways = [(edit, to) for edit, cost, to in _moves(state, role, fault) if cost + after[to] == costs[state] + least]
    if INSERT_COST + costs[_NEXT[state]] == costs[state]:
        edits, to = _choice(role, fault, after, _NEXT[state])
        ways.append((INSERT + edits, to))
    return min(ways)


def _backward(turns: list[tuple[str, str | None]], after: _Costs) -> tuple[list[_Costs], int]:
    """The costs after each turn of a chunk, first those before it; and the constant taken off the first."""
    found, total = [after], 0
    for role, fault in reversed(turns):
        after, least = _before(role, fault, after)
        found.append(after)
        total += least
    return found[::-1], total


def _forward(turns: list[tuple[str, str | None]], costs: list[_Costs], state: int) -> Iterator[tuple[str, int]]:
    """Each turn's edits (insertions before it first) and the state before them; last the state after the chunk."""
    for (role, fault), after in zip(turns, costs[1:], strict=True):
        edits, to = _choice(role, fault, after, state)
        yield edits, state
        state = to
    yield "", state


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows, cut where a chunk ends; only the chunks that a batch touches are held."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(batch.column("conv_id").to_pylist(), batch.column("chunk").to_pylist(), strict=True))
        cut = next((i for i in range(len(keys) - 1, 0, -1) if keys[i] != keys[i - 1]), 0)
        if held and (cut or keys[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table, int, list[tuple[str, str | None]]]]:
    """Key, table, first row and turns (role initial and first fault) of every chunk."""
    for table in _whole_chunks(batches):
        names = ("conv_id", "chunk", "initial", "fault", "said", "again")
        key, first, turns, seen = None, 0, [], set()
        for i, (conv, chunk, initial, fault, said, again) in enumerate(zip(*(table.column(n).to_pylist() for n in names), strict=True)):
            if i and (conv, chunk) != key:
                yield key, table, first, turns
                first, turns, seen = i, [], set()
            key = conv, chunk
            if fault != BLANK and (again or said in seen):
                fault = DUPLICATE
            seen.add(said)
            turns.append((initial, fault))
        if turns:
            yield key, table, first, turns


def _edited(rows: DataFrame, starts: dict[tuple, int], after: dict[tuple, _Costs], closing: set[tuple] | None) -> DataFrame:
    """The edits of every chunk, from its state at the start and the costs after it (by default those of a whole conversation)."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in EDITS.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), *[pa.string()] * 2, pa.int64(), *[pa.string()] * 3]
        out: list[list] = [[] for _ in names]

        def batch_of_rows() -> pa.RecordBatch:
            made = pa.record_batch([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], names)
            for column in out:
                column.clear()
            return made

        def add(*row) -> None:
            for column, value in zip(out, row, strict=True):
                column.append(value)

        for key, table, first, turns in _chunks(batches):
            costs, _ = _backward(turns, after.get(key, _END))
            place = 0
            for i, (edits, state) in enumerate(_forward(turns, costs, starts.get(key, _START))):
                if i == len(turns):
                    edits = INSERT * (_END[state] // INSERT_COST) if closing is None or key in closing else ""
                for letter in edits:
                    if letter == INSERT:
                        state = _NEXT[state]
                        add(*key, place, letter, None, None, None, _ROLES[state], "")
                    else:
                        turn, role, text = (table.column(n)[first + i].as_py() for n in ("turn", "role", "text"))
                        new = {KEEP: role, REROLE: _ROLES[_NEXT[state]], DELETE: None}[letter]
                        add(*key, place, letter, turns[i][1], turn, role, new, text)
                    place += 1
                if len(out[0]) >= 2000:
                    yield batch_of_rows()
        yield batch_of_rows()

    return rows.mapInArrow(edit, EDITS)


def _stitched(rows: DataFrame, chunks: dict) -> tuple[dict[tuple, int], dict[tuple, _Costs]]:
    """State before and costs after every chunk of the conversations that are cut; `chunks` lists each one's chunks in order."""
    following = {(c, a): (c, b) for c, own in chunks.items() for a, b in zip(own, own[1:], strict=False)}
    after = {(c, chunk): _END for c, own in chunks.items() for chunk in own}
    before: dict[tuple, _Costs] = {}
    ends: dict[tuple, list[int]] = {}
    open_chunks = dict(after)
    while open_chunks:

        def search(batches: Iterator[pa.RecordBatch], wanted: dict = open_chunks) -> Iterator[pa.RecordBatch]:
            for key, _, _, turns in _chunks(batches):
                if key in wanted:
                    costs, _ = _backward(turns, wanted[key])
                    states = [[s for _, s in _forward(turns, costs, start)][-1] for start in range(4)]
                    yield pa.record_batch([pa.array([x]) for x in (key[0], key[1], list(costs[0]), states)], pa.schema(
                        [("conv_id", pa.int64()), ("chunk", pa.int32()), ("costs", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))]))

        left = rows.where(F.col("chunk").isin(sorted({chunk for _, chunk in open_chunks})))
        for row in left.mapInArrow(search, "conv_id long, chunk int, costs array<long>, ends array<long>").collect():
            before[row["conv_id"], row["chunk"]], ends[row["conv_id"], row["chunk"]] = tuple(row["costs"]), row["ends"]
        open_chunks = {key: before[to] for key, to in following.items() if after[key] != before[to]}
        after |= open_chunks
    starts = {}
    for conv, own in chunks.items():
        state = _START
        for chunk in own:
            starts[conv, chunk] = state
            state = ends[conv, chunk][state]
    return starts, after


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each.

    Reads conv_id, turn, role and text. A conversation's turns are taken by turn (null
    first), equal ones in an order fixed by role and text; rows without conv_id form one
    conversation. A null role or text counts as empty. Faults: `blank` (no text),
    `duplicate` (role and text said before), `truncated` (no `.`, `!` or `?` at the end);
    the first that fits counts. Blank and duplicate turns are deleted.

    Returns conv_id, chunk and place (their order in the conversation), edit (K keep,
    R new role, D delete, I insert), fault, turn and old_role (null for insertions), role
    (null where deleted) and text. Of equally cheap edits, the alphabetically first are
    taken. An empty table gives no rows.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    trimmed = F.rtrim(text, F.lit(_SPACES))
    fault = F.when(trimmed == "", BLANK).when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    said = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    order = ["conv_id", "turn", "said", "row"]
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), F.substring(role, 1, 1).alias("initial"),
        fault.alias("fault"), said.alias("said"), F.monotonically_increasing_id().alias("row"),
    )
    # Ranges split a conversation of any size over many partitions.
    ranged = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("chunk", F.spark_partition_id())
    edges = ranged.groupBy("chunk").agg(F.min(F.struct("conv_id")).alias("low"), F.max(F.struct("conv_id")).alias("high")).orderBy("chunk").collect()
    chunks = defaultdict(list)
    for edge in edges:
        for conv in {edge["low"]["conv_id"], edge["high"]["conv_id"]}:
            chunks[conv].append(edge["chunk"])
    chunks = {conv: own for conv, own in chunks.items() if len(own) > 1}
    if not chunks:
        return _edited(ranged.withColumn("again", F.lit(False)), {}, {}, None)

    # At most one conversation is cut at each border between partitions.
    cut = F.coalesce(F.col("conv_id").isin([c for c in chunks if c is not None]), F.lit(None in chunks))
    long_ones = ranged.where(cut)
    places = long_ones.groupBy("conv_id", "said", "chunk").agg(F.lit(1).alias("one"))
    firsts = places.groupBy("conv_id", "said").agg(F.min("chunk").alias("first"), F.collect_list("chunk").alias("chunks"))
    repeats = firsts.where(F.size("chunks") > 1).select("conv_id", "said", "first", F.explode("chunks").alias("chunk")).where("chunk > first")
    marks = repeats.select(F.col("conv_id").alias("c"), F.col("said").alias("s"), F.col("chunk").alias("k"), F.lit(True).alias("again"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("said") == F.col("s")) & (F.col("chunk") == F.col("k"))
    marked = long_ones.join(marks, same, "left").drop("c", "s", "k").withColumn("again", F.coalesce("again", F.lit(False)))
    marked = stored(marked.repartition("conv_id", "chunk").sortWithinPartitions("conv_id", "chunk", "turn", "said", "row"))
    starts, after = _stitched(marked, chunks)
    whole = _edited(ranged.where(~cut).withColumn("again", F.lit(False)), {}, {}, None)
    return whole.unionByName(_edited(marked, starts, after, {(conv, own[-1]) for conv, own in chunks.items()}))


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the edits of `repair`: faults, cost, edits in order and a digest of the repaired text.

    conv_id; gaps (turn numbers missing between the lowest and highest); blank,
    duplicate and truncated turns; illegal (neighbours before the repair that are not
    system-user, user-assistant or assistant-user); cost; audit (the edits' letters);
    repaired_sha256 (of `role:text`, one turn a line). Rows are streamed in order, so a
    long conversation needs no memory but for its letters.
    """
    counted = [BLANK, DUPLICATE, TRUNCATED]
    names = ["conv_id", "gaps", *counted, "illegal", "cost", "audit", "repaired_sha256"]
    price = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        started, conv = False, None

        def finished() -> tuple:
            gaps = high - low + 1 - different if different else 0
            return conv, gaps, *(faults[f] for f in counted), illegal, cost, "".join(audit), digest.hexdigest()

        for batch in batches:
            for conv_id, edit, fault, turn, old_role, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not started or conv_id != conv:
                    if started:
                        done.append(finished())
                    started, conv, faults, illegal, cost, audit = True, conv_id, dict.fromkeys(counted, 0), 0, 0, []
                    digest, low, high, different, initial, lines = hashlib.sha256(), None, None, 0, None, 0
                audit.append(edit)
                cost += price[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                if fault:
                    faults[fault] += 1
                if edit != INSERT:
                    if turn is not None and turn != high:
                        low, high, different = turn if low is None else low, turn, different + 1
                    if initial is not None and initial + old_role[:1] not in ("su", "ua", "au"):
                        illegal += 1
                    initial = old_role[:1]
                if edit != DELETE:
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            if done:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names)
                done = []
        if started:
            yield pa.record_batch([pa.array([x], k) for x, k in zip(finished(), kinds, strict=True)], names)

    kinds = [pa.int64()] * 7 + [pa.string()] * 2
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place")
    columns = ordered.select("conv_id", "edit", "fault", "turn", "old_role", "role", "text")
    return columns.mapInArrow(report, ", ".join(f"{n} {'long' if k == pa.int64() else 'string'}" for n, k in zip(names, kinds, strict=True)))
