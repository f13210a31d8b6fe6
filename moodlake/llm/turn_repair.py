"""Repair of conversations whose turns got lost, doubled, emptied, cut off or misattributed.

The cheapest edits turn a conversation into an optional system turn followed by
pairs of a user's and an assistant's turn.  The work left after a row depends only on a
small vector: the cost of finishing from each state of that pattern.  Up to a constant
there are few such vectors, so the step over every fixed-length block of rows is
worked out once for each of them (the Four-Russians method).  A conversation is then
solved from its end, block by block, through that table; from its beginning, each
block is expanded again to read off the edits, the alphabetically first of equals.

Rows are dealt to tasks in order, so a long conversation spans several of them.  A task
sums up what its part of such a conversation does to any vector and any state; from
these few rows every task learns where its parts start and how they end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodlake.session import checkpoint_root

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for keeping or reassigning a row whose text is cut off.
CUT_OFF = 5

#: States of the pattern: nothing yet, after the system turn, after a user's turn, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: What each state may be followed by.
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Rows by first letter of the role (none of s, u, a is "-"), whole or cut off; "x" must be deleted.
SYMBOLS = [(role, cut) for role, cut in product("sua-", (0, 1))] + [("x", 0)]
MUST_GO = len(SYMBOLS) - 1
#: Rows of a block.
BLOCK = 4


def added_turn(state: int) -> int:
    """The state after the one turn that may be inserted or reassigned in ``state``."""
    return ASSISTANT if state == USER else USER


def choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a row in ``state``: letter, cost and next state."""
    role, cut = SYMBOLS[symbol]
    yield DELETE, COSTS[DELETE], state
    if symbol != MUST_GO:
        if role in NEXT[state]:
            yield KEEP, COSTS[KEEP] + cut * CUT_OFF, NEXT[state][role]
        yield REROLE, COSTS[REROLE] + cut * CUT_OFF, added_turn(state)


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of finishing from each state when turns may be inserted first."""
    costs = list(costs)
    for _ in STATES:
        costs = [min(costs[q], COSTS[INSERT] + costs[added_turn(q)]) for q in STATES]
    return tuple(costs)


class Tables(NamedTuple):
    """Vectors and blocks go by number; vector 0 is the one after a conversation's last row."""

    step: np.ndarray  # [vector, symbol] -> the vector before the row
    block: np.ndarray  # [vector, block] -> the vector before the block
    edits: list  # [vector][symbol][state] -> a row's letters and the state after it
    row_state: np.ndarray  # [vector, symbol, state] -> the state after the row
    block_state: np.ndarray  # [vector, block, state] -> the state after the block


def build_tables() -> Tables:
    """All vectors that can occur, less their smallest entry, and the steps between them."""
    far = 10**6
    vectors, step, edits = [with_inserts([0, far, far, 0])], [], []
    for vector in vectors:  # grows while new vectors turn up
        step.append([])
        edits.append([])
        for symbol in range(len(SYMBOLS)):
            before = with_inserts([min(cost + vector[q] for _, cost, q in choices(symbol, state)) for state in STATES])
            least = tuple(c - min(before) for c in before)
            if least not in vectors:
                vectors.append(least)
            step[-1].append(vectors.index(least))
            edits[-1].append([first_edits(symbol, state, vector, before) for state in STATES])
    step, row_state = np.array(step, np.int8), np.array([[[q for _, q in row] for row in rows] for rows in edits], np.int8)
    block, block_state = np.arange(len(vectors), dtype=np.int8)[:, None], np.tile(np.arange(4, dtype=np.int8), (len(vectors), 1, 1))
    for _ in range(BLOCK):  # put one more row in front
        first = row_state[block]
        behind = np.broadcast_to(block_state[:, :, None], first.shape)
        block_state = np.take_along_axis(behind, first, 3).transpose(0, 2, 1, 3).reshape(len(vectors), -1, 4)
        block = step[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return Tables(step, block, edits, row_state, block_state)


def first_edits(symbol: int, state: int, after: tuple[int, ...], before: tuple[int, ...]) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits up to and with a row, and the state they lead to."""
    letters = ""
    while True:
        options = [(letter, q) for letter, cost, q in choices(symbol, state) if cost + after[q] == before[state]]
        if before[state] == COSTS[INSERT] + before[added_turn(state)]:
            options.append((INSERT, added_turn(state)))
        letter, state = min(options)
        letters += letter
        if letter != INSERT:
            return letters, state


TABLES = build_tables()


# --------------------------------------------------------------------------- one part of a conversation


def cut_in_blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first rows, fewer than a block, and the numbers of the whole blocks behind them."""
    head = len(symbols) % BLOCK
    return symbols[:head], symbols[head:].reshape(-1, BLOCK).astype(np.int64) @ len(SYMBOLS) ** np.arange(BLOCK - 1, -1, -1)


def vectors_after(symbols: np.ndarray, end: int | np.ndarray) -> tuple[list, list, int | np.ndarray]:
    """Working back from ``end``: the vectors after each first row and after each block, and the one before the part."""
    head, blocks = cut_in_blocks(symbols)
    after_blocks, after_rows = [], []
    for code in blocks[::-1]:
        after_blocks.append(end)
        end = TABLES.block[end, code]
    for symbol in head[::-1]:
        after_rows.append(end)
        end = TABLES.step[end, symbol]
    return after_rows[::-1], after_blocks[::-1], end


def edits_of(symbols: np.ndarray, end: int, state: int) -> tuple[list[str], int]:
    """The letters of each row of a part that begins in ``state`` with vector ``end`` behind it, and the state it ends in."""
    vectors, after_blocks, _ = vectors_after(symbols, end)
    for k, vector in enumerate(after_blocks):  # expand each block, from its end
        first = len(symbols) % BLOCK + k * BLOCK
        inside = [vector]
        for symbol in symbols[first + BLOCK - 1 : first : -1]:
            inside.append(TABLES.step[inside[-1], symbol])
        vectors += inside[::-1]
    letters = []
    for vector, symbol in zip(vectors, symbols):
        row, state = TABLES.edits[vector][symbol][state]
        letters.append(row)
    return letters, state


def summary(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a part does to any vector behind it, and, under each of those, to any state before it."""
    every = np.arange(len(TABLES.step))
    after_rows, after_blocks, before = vectors_after(symbols, every)
    head, blocks = cut_in_blocks(symbols)
    states = np.tile(np.arange(4), (len(every), 1))
    for table, vectors, codes in ((TABLES.row_state, after_rows, head), (TABLES.block_state, after_blocks, blocks)):
        for vector, code in zip(vectors, codes):
            states = np.take_along_axis(table[vector, code], states, 1)
    return before, states


# --------------------------------------------------------------------------- conversations on Spark

SPACES = " \t\n\v\f\r"
REPAIRED = "conv_id {id}, place long, edit string, turn {turn}, was string, role string, text string, flaw string"


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``flaw`` and ``symbol``, dealt to tasks and sorted by conversation, turn and given order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).checkpoint()
    said = F.unhex(F.sha2(F.concat(F.length("role"), F.lit(":"), F.col("role"), F.col("text")), 256))
    rows = rows.select("*", said.alias("said"), F.struct("turn", F.monotonically_increasing_id().alias("row")).alias("at"))
    times = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(F.min("at").alias("first"), F.count("*").alias("times"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said"))
    rows = rows.join(times.filter("times > 1"), same, "left")
    body = F.rtrim(F.col("text"), F.lit(SPACES))
    cut = ~F.substring(body, -1, 1).isin(".", "!", "?")
    flaw = F.when(body == "", "blank").when(F.col("at") > F.col("first"), "duplicate").when(cut, "truncated")
    letter = F.substring("role", 1, 1)
    kind = F.when(letter == "s", 0).when(letter == "u", 2).when(letter == "a", 4).otherwise(6)
    symbol = F.when(F.col("flaw").isNull(), kind).when(F.col("flaw") == "truncated", kind + 1).otherwise(MUST_GO)
    marked = rows.withColumn("flaw", flaw).select("conv_id", "at", "role", "text", "flaw", symbol.cast("int").alias("symbol"))
    dealt = marked.repartitionByRange("conv_id", "at").sortWithinPartitions("conv_id", "at")
    return dealt.select("conv_id", "at.turn", "role", "text", "flaw", "symbol", F.spark_partition_id().alias("task")).checkpoint()


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Each conversation's rows within a task, and whether it is the task's last."""
    held, current = [], None
    for batch in batches:
        start = 0
        for conv, rows in groupby(batch.column("conv_id").to_pylist()):
            if held and conv != current:
                yield pa.concat_batches(held), False
                held = []
            size = len(list(rows))
            held.append(batch.slice(start, size))
            start, current = start + size, conv
    if held:
        yield pa.concat_batches(held), True


def symbols_of(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("symbol").to_numpy()


def task_ends(ordered: DataFrame) -> dict[int, tuple[int, int, bool]]:
    """For tasks whose first or last conversation runs on in another: first state, last vector, whether more follows.

    Each task reports its outer conversations only, and the result has an entry for
    each such task at most, so its size is bounded by the number of tasks.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (rows, last) in enumerate(conversations(batches)):
            if i == 0 or last:
                before, states = summary(symbols_of(rows))
                part = {"conv_id": rows.column("conv_id")[:1], "task": rows.column("task")[:1], "before": [before.tolist()], "states": [states.ravel().tolist()]}
                yield pa.RecordBatch.from_pydict(part)

    conv = ordered.schema["conv_id"].dataType.simpleString()
    parts = ordered.select("conv_id", "symbol", "task").mapInArrow(report, f"conv_id {conv}, task int, before array<long>, states array<long>").checkpoint()
    spread = parts.groupBy("conv_id").agg(F.count("*").alias("n"), F.array_sort(F.collect_list(F.struct("task", "before", "states"))).alias("parts"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parts in batch.column("parts").to_pylist():
                ends = [0]
                for part in parts[:0:-1]:
                    ends.append(part["before"][ends[-1]])
                state, rows = START, []
                for part, end in zip(parts, ends[::-1]):
                    rows.append({"task": part["task"], "state": state, "end": end, "more": part is not parts[-1]})
                    state = part["states"][4 * end + state]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("task", pa.int32()), ("state", pa.int64()), ("end", pa.int64()), ("more", pa.bool_())]))

    found = spread.filter("n > 1").select("parts").mapInArrow(chain, "task int, state long, end long, more boolean")
    ends: dict[int, tuple[int, int, bool]] = {}
    for task, state, end, more in found.collect():
        was = ends.get(task, (START, 0, False))  # one conversation may come in, another go out
        ends[task] = (max(state, was[0]), max(end, was[1]), more or was[2])
    return ends


def repaired_rows(rows: pa.RecordBatch, first: int, state: int, end: int, more: bool) -> pa.RecordBatch:
    """The rows of a part with their edits, inserted turns among them."""
    letters, _ = edits_of(symbols_of(rows), end, state)
    source, edits, roles = [], [], []
    given = rows.column("role").to_pylist()
    for i, row in enumerate([*letters, None]):
        for letter in ("" if more else TAIL[state]) if row is None else row:
            if letter in (INSERT, REROLE):
                state = added_turn(state)
            elif letter == KEEP:
                state = NEXT[state][given[i][0]]
            source.append(None if letter == INSERT else i)
            edits.append(letter)
            roles.append(ROLES[state] if letter in (INSERT, REROLE) else given[i])
    taken = rows.take(pa.array(source, pa.int64()))
    head = rows.column("conv_id")[0].as_py()
    columns = {
        "conv_id": pa.array([head] * len(source), rows.schema.field("conv_id").type),
        "place": pa.array(np.arange(first, first + len(source)) + (rows.column("task")[0].as_py() << 33)),
        "edit": pa.array(edits, pa.string()),
        "turn": taken.column("turn"),
        "was": taken.column("role"),
        "role": pa.array(roles, pa.string()),
        "text": taken.column("text").fill_null(""),
        "flaw": taken.column("flaw"),
    }
    return pa.RecordBatch.from_pydict(columns)


#: Letters after the last row, by state.
TAIL = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    A row is ``blank`` (only white space), a ``duplicate`` (role and text came
    before in the conversation) or ``truncated`` (does not end in ``.``, ``!`` or ``?``);
    the first of these counts.  Blank rows and duplicates are deleted.  Returns, in the order of
    ``place``, one row for each edit: ``K`` keeps a row, ``R`` gives it another ``role``
    (``was`` has the old one), ``D`` deletes it, ``I`` inserts an empty turn.  All but the
    deleted rows are the repaired conversation.

    Rows go by ``turn``, nulls first, equal turns in the order given.  Null roles and
    texts count as empty, null conversation ids as one conversation, other columns
    are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(turns.sparkSession)
    ordered = in_order(turns)
    ends = task_ends(ordered)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ready, size = 0, [], 0
        for rows, last in conversations(batches):
            state, end, more = ends.get(rows.column("task")[0].as_py(), (START, 0, False))
            out = repaired_rows(rows, place, state if not place else START, end if last else 0, more and last)
            place += max(1, out.num_rows)
            ready.append(out)
            size += out.num_rows
            if size >= 1 << 12:
                yield pa.concat_batches(ready)
                ready, size = [], 0
        if ready:
            yield pa.concat_batches(ready)

    types = {"id": turns.schema["conv_id"].dataType.simpleString(), "turn": turns.schema["turn"].dataType.simpleString()}
    return ordered.mapInArrow(run, REPAIRED.format(**types))


# --------------------------------------------------------------------------- one line for each conversation

FLAWS = ["blank", "duplicate", "truncated"]
LEGAL = {"su", "ua", "au"}


class Account:
    """Figures of one conversation, gathered row by row."""

    def __init__(self) -> None:
        self.turns, self.low, self.high = 0, None, None
        self.flaws = dict.fromkeys(FLAWS, 0)
        self.illegal = self.cost = 0
        self.initial = None
        self.audit = bytearray()
        self.hash, self.empty = sha256(), True

    def add(self, row: dict) -> None:
        edit = row["edit"]
        self.audit += edit.encode()
        self.cost += COSTS[edit] + CUT_OFF * (row["flaw"] == "truncated" and edit != DELETE)
        if edit != INSERT:
            initial = row["was"][:1]
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL
            self.initial = initial
            if row["flaw"]:
                self.flaws[row["flaw"]] += 1
            if row["turn"] is not None and row["turn"] != self.high:
                self.turns += 1
                self.low = row["turn"] if self.low is None else self.low
                self.high = row["turn"]
        if edit != DELETE:
            self.hash.update(("" if self.empty else "\n").encode() + f"{row['role']}:{row['text']}".encode())
            self.empty = False

    def result(self, conv_id: object) -> dict:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"conv_id": conv_id, "gaps": gaps, **self.flaws, "illegal": self.illegal, "cost": self.cost, "audit": self.audit.decode(), "repaired_sha256": self.hash.hexdigest()}


def account(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`: its gaps, flaws, edits, their cost and a digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring rows whose roles may not
    follow one another, both before the repair.  ``repaired_sha256`` covers the repaired
    conversation as lines of ``role:text``.  SHA-256 has no parallel form, so one task reads
    a conversation, row by row, and holds its edits but not its texts.
    """
    conv = repaired.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in ["gaps", *FLAWS, "illegal", "cost"])
    schema = f"conv_id {conv}, {longs}, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_account = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if open_account is None or row["conv_id"] != current:
                    if open_account:
                        done.append(open_account.result(current))
                    current, open_account = row["conv_id"], Account()
                open_account.add(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, fields)
        if open_account:
            yield pa.RecordBatch.from_pylist([open_account.result(current)], fields)

    fields = to_arrow_schema(StructType.fromDDL(schema))
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(run, schema)
