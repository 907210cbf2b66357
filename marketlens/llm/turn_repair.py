"""Repairing the turns of damaged conversations by the cheapest edits.

A sound conversation is empty, or has pairs of a user and an assistant turn, after one system turn at
most. Each turn is kept, given the role that is due, or deleted, and missing turns are inserted empty.

The cost of repairing the rest of a conversation, for each of the four states that its beginning can
leave it in, is a vector of which only a few exist once their least cost is taken off. A turn counts by
its symbol: its role, and whether it is whole, truncated or must go. Tables hold, for every vector and
every block of symbols, the vector before the block and the cost taken off, so that a conversation is
solved a block at a time, from its end. Blocks are then opened again from the front to read off the
edits; knowing the cost of every rest makes ties safe to settle letter by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.staging import staged

#: Costs of the edits; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Symbols looked up at once.
BLOCK = 4

# What the turns so far leave open: nothing said yet, after the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
COMPLETE = (START, ASSISTANT)
#: The turn that each state waits for, which is also the state after it.
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Role initials, each with the states in which such a turn may stay and the state after it.
INITIALS = {"s": ((START,), SYSTEM), "u": ((START, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
#: Symbol 0 must go; the others are 1 + 2 * (place of the initial, 3 for any other role) + truncated.
SYMBOLS = 9

WHITESPACE = " \t\n\x0b\f\r"
Vector = tuple[int, ...]


def _with_insertions(costs: list[float]) -> Vector:
    """The costs of the states when turns may also be inserted first."""
    for _ in STATES:
        costs = [min(c, INSERT + costs[due]) for c, due in zip(costs, DUE)]
    return tuple(costs)


def _edits(symbol: int, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit that a turn allows in a state, by the edit's initial."""
    found = {"D": (DELETE, state)}
    if symbol:
        initial, truncated = divmod(symbol - 1, 2)
        if initial < len(INITIALS):
            states, after = list(INITIALS.values())[initial]
            if state in states:
                found["K"] = (truncated * TRUNCATED, after)
        found["R"] = (REROLE + truncated * TRUNCATED, DUE[state])
    return found


class RepairTables:
    """Tables from the costs after a turn, or a block of them, to those before it, and the edits of single turns."""

    def __init__(self, block: int = BLOCK) -> None:
        self.block = block
        end = _with_insertions([0 if s in COMPLETE else float("inf") for s in STATES])
        self.vectors, numbers = [end], {end: 0}
        self.before: list[list[int]] = []
        self.cost: list[list[int]] = []
        self.edits: list[list[list[tuple[str, int]]]] = []
        for after in self.vectors:  # grows by the vectors found on the way
            row = []
            for symbol in range(SYMBOLS):
                costs = _with_insertions([min(c + after[to] for c, to in _edits(symbol, s).values()) for s in STATES])
                least = min(costs)
                vector = tuple(c - least for c in costs)
                if vector not in numbers:
                    numbers[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((numbers[vector], least, [self._first_letters(symbol, s, costs, after) for s in STATES]))
            for table, values in zip((self.before, self.cost, self.edits), zip(*row)):
                table.append(list(values))
        self.endings = []
        for state in STATES:
            letters = ""
            while state not in COMPLETE:
                letters, state = letters + "I", DUE[state]
            self.endings.append(letters)

        one, cost = np.array(self.before), np.array(self.cost)
        blocks, costs = np.arange(len(one))[:, None], np.zeros((len(one), 1), np.int64)
        for _ in range(block):  # one more symbol in front of the blocks so far
            costs = (costs[:, None, :] + cost[blocks].transpose(0, 2, 1)).reshape(len(one), -1)
            blocks = one[blocks].transpose(0, 2, 1).reshape(len(one), -1)
        self.block_before, self.block_cost = blocks.tolist(), costs.tolist()

    @staticmethod
    def _first_letters(symbol: int, state: int, costs: Vector, after: Vector) -> tuple[str, int]:
        """The least letters of a cheapest way past the turn from ``state``, insertions before it included, and where it leads."""
        letters = ""
        while True:
            ways = {e: to for e, (c, to) in _edits(symbol, state).items() if c + after[to] == costs[state]}
            if INSERT + costs[DUE[state]] == costs[state]:
                ways["I"] = DUE[state]
            letter = min(ways)
            letters, state = letters + letter, ways[letter]
            if letter != "I":
                return letters, state

    def solve(self, symbols: np.ndarray) -> tuple[int, str]:
        """Least cost of a repair and the initials of its edits in order, the ASCII-least among the cheapest."""
        first = len(symbols) % self.block
        codes = symbols[first:].reshape(-1, self.block).astype(np.int64) @ SYMBOLS ** np.arange(self.block)[::-1]
        at = cost = 0
        ends = []
        for code in codes[::-1].tolist():
            ends.append(at)
            cost += self.block_cost[at][code]
            at = self.block_before[at][code]
        ends.append(at)
        turns = symbols.tolist()
        for symbol in turns[:first][::-1]:
            cost += self.cost[at][symbol]
            at = self.before[at][symbol]
        letters, state = [], START
        stops = range(first, len(turns) + 1, self.block)
        for start, stop, end in zip([0, *stops], stops, reversed(ends)):
            inner = [end]
            for symbol in turns[start + 1 : stop][::-1]:
                inner.append(self.before[inner[-1]][symbol])
            for symbol, after in zip(turns[start:stop], reversed(inner)):
                text, state = self.edits[after][symbol][state]
                letters.append(text)
        return int(cost + self.vectors[at][START]), "".join(letters) + self.endings[state]


@lru_cache
def repair_tables(block: int = BLOCK) -> RepairTables:
    return RepairTables(block)


def _symbol(role: Column, stays: Column, truncated: Column) -> Column:
    initial = F.coalesce(*[F.when(F.left(role, F.lit(1)) == i, F.lit(n)) for n, i in enumerate(INITIALS)], F.lit(len(INITIALS)))
    return F.when(stays, 1 + 2 * initial + truncated.cast("int")).otherwise(0).cast("tinyint")


def mark_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Number the turns of each conversation and name the first ``fault`` of each: blank, duplicate or truncated.

    Returns conv, turn, role, text, ``place`` (from 1), ``fault`` (null if none), ``misplaced`` (the role
    can't follow the one before) and ``symbol``. Turns are ordered by number, those without one first,
    then role and text. A null role or text counts as a single space. A turn repeats an earlier one if
    role and text are equal; it is truncated if it doesn't end in a full stop, exclamation or question mark.
    """
    text = F.coalesce(turns[text_col], F.lit(" "))
    role = F.coalesce(turns[role_col], F.lit(" "))
    rows = turns.select(turns[conv_col].alias("conv"), turns[turn_col].alias("turn"), role.alias("role"), text.alias("text"))
    trimmed = F.rtrim("text", F.lit(WHITESPACE))
    rows = rows.withColumns({"digest": F.md5("text"), "blank": trimmed == "", "cut": ~F.right(trimmed, F.lit(1)).isin(".", "!", "?")})
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    whole = Window.partitionBy("conv").orderBy(*order)
    same = Window.partitionBy("conv", "role", "digest").orderBy(*order)
    # Dealt out by conversation, both windows and what follows use one shuffle.
    rows = rows.repartition("conv").withColumn("copy", F.row_number().over(same))
    fault = F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate").when(F.col("cut"), "truncated")
    both = F.concat(F.left(F.lag("role").over(whole), F.lit(1)), F.left("role", F.lit(1)))
    return rows.withColumns({
        "place": F.row_number().over(whole), "fault": fault, "misplaced": F.coalesce(~both.isin("su", "ua", "au"), F.lit(False)),
    }).select(
        "conv", "turn", "role", "text", "place", "fault", "misplaced",
        _symbol(F.col("role"), ~F.col("blank") & (F.col("copy") == 1), F.col("cut")).alias("symbol"),
    )


def _runs(batch: pa.RecordBatch, fresh: str) -> Iterator[tuple[bool, int, int]]:
    """Stretches of a batch's rows that belong together, and whether each begins at a ``fresh`` row."""
    starts = np.flatnonzero(batch.column(fresh).to_numpy(zero_copy_only=False))
    edges = sorted({0, *starts.tolist()})
    for a, b in zip(edges, [*edges[1:], batch.num_rows]):
        if a < b:
            yield a in starts, a, b


def plan_repairs(marked: DataFrame, block: int = BLOCK) -> DataFrame:
    """The ``cost`` and ``audit`` (initials of the edits: Keep, Rerole, Delete, Insert) of each conversation of ``mark_turns``.

    Turns stream past in order; a task holds one byte for each turn of one conversation.
    """

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        conv, cost, audit = zip(*done) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(conv, kind), pa.array(cost, pa.int64()), pa.array(audit, pa.string())], ["conv", "cost", "audit"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, conv, symbols = repair_tables(block), None, []
        for batch in batches:
            kind, done = batch.schema.field("conv").type, []
            for fresh, a, b in _runs(batch, "fresh"):
                if fresh:
                    if symbols:
                        done.append((conv, *tables.solve(np.concatenate(symbols))))
                    conv, symbols = batch.column("conv")[a].as_py(), []
                symbols.append(batch.column("symbol")[a:b].to_numpy(zero_copy_only=False))
            yield rows(done, kind)
        if symbols:
            yield rows([(conv, *tables.solve(np.concatenate(symbols)))], kind)

    schema = T.StructType([T.StructField("conv", marked.schema["conv"].dataType), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    ordered = marked.select("conv", "place", "symbol", (F.col("place") == 1).alias("fresh")).repartition("conv").sortWithinPartitions("conv", "place")
    return ordered.select("conv", "symbol", "fresh").mapInArrow(solve, schema)


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv, ``position`` (from 1), ``edit`` (its initial), role and text of each turn left.

    Each conversation's audit goes ahead of its turns, which then stream past it.
    """
    schema = T.StructType([
        T.StructField("conv", marked.schema["conv"].dataType), T.StructField("position", T.LongType()),
        T.StructField("edit", T.StringType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType()),
    ])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, position, state = None, "", 0, 0, START
        for batch in batches:
            made = []

            def insert() -> None:
                nonlocal at, position, state
                while at < len(audit) and audit[at] == "I":
                    at, position, state = at + 1, position + 1, DUE[state]
                    made.append((conv, position, "I", NAMES[state], ""))

            for conv_now, place, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv", "place", "role", "text")]):
                if not place:
                    conv, audit, at, position, state = conv_now, text, 0, 0, START
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        state = DUE[state] if letter == "R" else INITIALS[role[0]][1]
                        position += 1
                        made.append((conv, position, letter, NAMES[state] if letter == "R" else role, text))
                insert()
            columns = zip(*made) if made else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string(), pa.string()))], schema.names
            )

    audits = plans.select("conv", F.lit(0).alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    together = marked.select("conv", "place", "role", "text").union(audits).repartition("conv").sortWithinPartitions("conv", "place")
    return together.mapInArrow(edit, schema)


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them: one row for each conversation, and the repaired turns.

    The first table has conv, ``gaps`` (turn numbers missing between the first and the last), how many
    turns are ``blank``, ``duplicate`` and ``truncated``, how many are ``illegal`` after the one before,
    and the repair's ``cost`` and ``audit``. The second is that of ``apply_repairs``; conversations of which
    nothing is left have no rows there. Rows without a conversation id form one conversation. Other
    columns are ignored, and an empty table gives two empty ones. A conversation's turns may be any number:
    they are sorted, not gathered.
    """
    marked = staged(mark_turns(turns, conv_col, turn_col, role_col, text_col), "marked_turns")
    plans = staged(plan_repairs(marked), "repair_plans")
    counts = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("misplaced").alias("illegal"),
    )
    found = counts.join(plans.withColumnRenamed("conv", "same"), F.col("conv").eqNullSafe(F.col("same"))).drop("same")
    return found, apply_repairs(marked, plans)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The lower-case hex SHA-256 of each repaired conversation's ``role:text`` lines, joined by newlines.

    Lines stream past in order, so a conversation is never held whole.
    """
    schema = T.StructType([T.StructField("conv", repaired.schema["conv"].dataType), T.StructField("sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, kind = None, None, None
        for batch in batches:
            kind, done = batch.schema.field("conv").type, []
            for conv_now, position, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv", "position", "role", "text")]):
                if position == 1:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = conv_now, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], schema.names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([state.hexdigest()])], schema.names)

    ordered = repaired.repartition("conv").sortWithinPartitions("conv", "position")
    return ordered.select("conv", "position", "role", "text").mapInArrow(digest, schema)
