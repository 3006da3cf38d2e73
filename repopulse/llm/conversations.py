"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Turns can have faults: they are blank, repeat an earlier turn, or break
off. Four edits mend a conversation: Keep (free), Rerole to user or assistant (2), Delete
(3, and the only edit for blank and repeated turns) and Insert an empty user or assistant
turn (2). A broken-off turn that stays adds 1. Among equally cheap repairs, the one whose
edits' initials come first in ASCII order is taken.

**Secondary-sorted streaming.** Turns are dealt out by conversation and sorted by turn, and
a task walks through them batch by batch. It never holds a conversation, however long:

1. From the last turn to the first, the least cost of finishing the conversation is known
   after each turn, for each of four states: nothing yet, or after a system, user or
   assistant turn. The best edit in each state, one byte a turn, leaves the task as a row.
2. From the first turn to the last, these bytes come back through the next sort, each just
   before its turn, and the task follows them.

The first pass reads only digests of the texts, so texts are shuffled once. Equal turns of
one conversation travel through it as one row, whatever their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from repopulse.llm.tables import map_batches, prepare

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: States: nothing yet, or the role of the last turn.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The role that may follow each state by insertion or new role, and the state after it.
NEXT_ROLE = {EMPTY: "user", AFTER_SYSTEM: "user", AFTER_USER: "assistant", AFTER_ASSISTANT: "user"}
NEXT_STATE = {EMPTY: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
#: Cost of finishing a conversation without further turns: insert what the last pair lacks.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
#: Edits by their number in a byte of moves, in ASCII order of their initials.
EDITS = ("Delete", "Insert", "Keep", "Rerole")
DELETE, INSERT, KEEP, REROLE = range(4)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"
LEGAL_PAIRS = {"su", "ua", "au"}


@lru_cache(maxsize=100_000)
def best_moves(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from those after it, and the best edit of each state, two bits each."""
    options: list[list[tuple[int, int]]] = []
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for state in range(4):
        edits = [(DELETE_COST + after[state], DELETE)]
        if fault not in (BLANK, DUPLICATE):
            edits.append((REROLE_COST + extra + after[NEXT_STATE[state]], REROLE))
            if initial == NEXT_ROLE[state][0]:
                edits.append((extra + after[NEXT_STATE[state]], KEEP))
            if initial == "s" and state == EMPTY:
                edits.append((extra + after[AFTER_SYSTEM], KEEP))
        options.append(edits)
    costs = [min(edits)[0] for edits in options]
    for _ in range(2):  # more than two insertions in a row never pay
        costs = [min(costs[s], INSERT_COST + costs[NEXT_STATE[s]]) for s in range(4)]
    moves = 0
    for state, edits in enumerate(options):
        edits.append((INSERT_COST + costs[NEXT_STATE[state]], INSERT))
        moves |= min(edit for cost, edit in edits if cost == costs[state]) << 2 * state
    least = min(costs)  # only differences matter, so few different tuples occur
    return tuple(c - least for c in costs), moves


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moves of every turn, from turns sorted last to first."""
    conversation, costs = object(), END_COSTS
    for batch in batches:
        moves = []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("_conv", "_role", "_fault"))):
            if conv != conversation:
                conversation, costs = conv, END_COSTS
            costs, move = best_moves(costs, role[:1], fault)
            moves.append(move)
        yield batch.append_column("_moves", pa.array(moves, pa.int32()))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Repaired turns from turns sorted first to last, each after the row with its moves.

    Tuples of conversation, turn, role and text after the repair, edit, fault and old role.
    """
    conversation, state, moves, fault, started = None, EMPTY, 0, None, False

    def insert() -> tuple:
        nonlocal state
        row = (conversation, None, NEXT_ROLE[state], "", EDITS[INSERT], None, None)
        state = NEXT_STATE[state]
        return row

    for batch in batches:
        rows = []
        for conv, turn, role, text, new_moves, new_fault in zip(*(c.to_pylist() for c in batch.columns)):
            if started and conv != conversation:
                while state in (AFTER_SYSTEM, AFTER_USER):
                    rows.append(insert())
                state = EMPTY
            conversation, started = conv, True
            if new_moves is not None:  # the turn itself follows, perhaps many times
                moves, fault = new_moves, new_fault
                continue
            while (edit := moves >> 2 * state & 3) == INSERT:
                rows.append(insert())
            new_role = role
            if edit == REROLE:
                new_role = NEXT_ROLE[state]
            if edit != DELETE:
                state = AFTER_SYSTEM if edit == KEEP and role[:1] == "s" else NEXT_STATE[state]
            rows.append((conv, turn, new_role, text, EDITS[edit], fault, role))
            moves, fault = 0, fault if fault == BLANK else DUPLICATE  # copies go
        yield rows
    rows = []
    while started and state in (AFTER_SYSTEM, AFTER_USER):
        rows.append(insert())
    yield rows


def _walk(turns: DataFrame, task: Callable[[Iterator[list[tuple]]], Iterator[list[tuple]]], schema: str) -> DataFrame:
    """Run ``task`` over the repaired turns of whole conversations."""
    prepare(turns.sparkSession)
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = turns.select(
        F.col("conv_id").alias("_conv"), F.col("turn").cast("long").alias("_turn"),
        F.coalesce(F.col("role"), F.lit("")).alias("_role"), text.alias("_text"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("_digest"),
    )
    end = F.substring(F.rtrim("_text", F.lit(WHITE_SPACE)), -1, 1)
    equal = rows.select("_conv", "_turn", "_role", "_digest", end.alias("_end")).distinct()
    nth = F.row_number().over(Window.partitionBy("_conv", "_role", "_digest").orderBy(F.asc_nulls_first("_turn")))
    fault = F.when(F.col("_end") == "", BLANK).when(nth > 1, DUPLICATE).when(~F.col("_end").isin(".", "!", "?"), TRUNCATED)
    # The number of tasks is left to Spark. A conversation always lies in one of them.
    backwards = equal.withColumn("_fault", fault).repartition("_conv").sortWithinPartitions(
        "_conv", F.desc_nulls_last("_turn"), F.desc("_role"), F.desc("_digest")
    ).select("_conv", "_turn", "_role", "_digest", "_fault")
    plan = map_batches(
        backwards, _plan, f"_conv {conv_type}, _turn long, _role string, _digest binary, _fault string, _moves int"
    )
    forwards = plan.unionByName(rows, allowMissingColumns=True).repartition("_conv").sortWithinPartitions(
        "_conv", F.asc_nulls_first("_turn"), "_role", "_digest", F.asc_nulls_last("_moves")
    ).select("_conv", "_turn", "_role", "_text", "_moves", "_fault")
    out = T.StructType.fromDDL(f"conv_id {conv_type}, {schema}")
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in task(_repaired(batches)):
            columns = list(zip(*found)) or [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return map_batches(forwards, run, out)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with the edit that mends its conversation, and the turns to insert.

    Columns: ``conv_id``, ``turn`` (null for inserted turns), ``role`` and ``text`` after the
    repair, ``edit`` (Keep, Rerole, Delete or Insert), ``fault`` (blank, duplicate, truncated or
    null), ``old_role``, and ``position``, which numbers a conversation's rows in order. The
    repaired conversation is all rows but the deleted ones.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns without a number come first. Equal numbers are ordered by role, then by a digest of
    the text. A null role or text counts as empty, and a null ``conv_id`` is a conversation of
    its own. Repeated rows are repeated turns. Texts and conversations may have any length.
    An empty table gives no rows.
    """

    def number(repaired: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        conversation, position = object(), 0
        for rows in repaired:
            out = []
            for row in rows:
                position = position + 1 if row[0] == conversation else 0
                conversation = row[0]
                out.append((*row, position))
            yield out

    return _walk(turns, number, "turn long, role string, text string, edit string, fault string, old_role string, position long")


class _Report:
    """What :func:`audit_conversations` says about one conversation, turn by turn."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.edits, self.digest, self.separator = bytearray(), hashlib.sha256(), ""

    def add(self, turn, role, text, edit, fault, old_role) -> None:
        self.edits += edit[:1].encode()
        self.cost += {"Keep": 0, "Rerole": REROLE_COST, "Delete": DELETE_COST, "Insert": INSERT_COST}[edit]
        if edit != "Delete":
            self.cost += TRUNCATED_COST * (fault == TRUNCATED)
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"
        if edit == "Insert":
            return
        if fault:
            self.faults[fault] += 1
        if self.before is not None:
            self.illegal += self.before[:1] + old_role[:1] not in LEGAL_PAIRS
        self.before = old_role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest())


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and what its repair does and costs.

    Columns: ``conv_id``; ``gaps``, the numbers missing between its first and last turn; the
    turns that are ``blank``, ``duplicate`` or ``truncated``; ``illegal``, neighbouring turns whose
    roles may not follow each other; the repair's ``cost``; ``audit``, the initials of its edits
    in order; ``repaired_sha256``, the digest of the repaired turns as lines of role, colon and
    text. Odd rows are treated as in :func:`repair_conversations`.
    """

    def sum_up(repaired: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
        report = None
        for rows in repaired:
            out = []
            for conv, *turn in rows:
                if report is None or conv != report.conversation:
                    if report is not None:
                        out.append(report.row())
                    report = _Report(conv)
                report.add(*turn)
            yield out
        if report is not None:
            yield [report.row()]

    return _walk(
        turns, sum_up, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    )
