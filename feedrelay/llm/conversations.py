"""Repair of conversations at least cost: turns that are blank, repeated or cut off, and roles out of order.

A repaired conversation may begin with a system turn; then user and assistant take turns, and the
assistant has the last word. Each turn is kept, given the role that is due, or deleted, and empty turns may
be inserted, each at its cost (COSTS). Blank and repeated turns must be deleted. Of equally cheap repairs
the one whose edits come first in the alphabet is taken.

Whether a turn should stay depends on all that follow it, so a conversation is read twice in one sorted
stream: first its turns without their texts, last to first, then whole, first to last. The first pass
carries the least cost of the rest for each role that may come before, and leaves two bytes for each turn
that tell its fault and the best edit after each of these roles. The second pass follows them. Batches may end
anywhere in a conversation, no text is held, and of a very long conversation most bytes wait in a file.

Defined cases: turns are ordered by turn number, null first, then by role and text. A null text is blank.
Roles other than system, user and assistant, and null ones, have no place in a conversation. Rows without
a conv_id are one conversation. Columns beside conv_id, turn, role and text are not read.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = EDITS = ("delete", "insert", "keep", "rerole")
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
#: What it adds to leave a turn in that was cut off.
CUT_OFF_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
FAULTS = (None, BLANK, DUPLICATE, TRUNCATED)

#: The role of the last turn so far; the first stands for no turn. A conversation may end after the first and the last.
ROLES = ("", "system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
_NEVER = 1 << 30


def _due(last: int) -> int:
    """The role, but for system, that may follow a role."""
    return ASSISTANT if last == USER else USER


def _may_follow(role: int, last: int) -> bool:
    return role == _due(last) or role == SYSTEM and last == START


@lru_cache(maxsize=None)
def _with_inserts(rest: tuple[int, ...]) -> tuple[int, ...]:
    """The least costs if turns may be inserted first; two always lead back to the same role."""
    step = COSTS[INSERT]
    return tuple(min(rest[r], step + rest[_due(r)], 2 * step + rest[_due(_due(r))]) for r in range(4))


AT_END = _with_inserts(tuple(0 if role in ENDS else _NEVER for role in range(4)))


@lru_cache(maxsize=None)
def best_edits(rest: tuple[int, ...], role: int, fault: str | None) -> tuple[tuple[int, ...], int]:
    """From the costs of what follows a turn, those that include it, less what they have in common, and
    the best edit after each role, two bits for each."""
    extra = CUT_OFF_COST if fault == TRUNCATED else 0
    options = []
    for last in range(4):
        costs = {DELETE: COSTS[DELETE] + rest[last]}
        if fault not in (BLANK, DUPLICATE):
            if _may_follow(role, last):
                costs[KEEP] = COSTS[KEEP] + extra + rest[role]
            costs[REROLE] = COSTS[REROLE] + extra + rest[_due(last)]
        options.append(costs)
    here = _with_inserts(tuple(min(costs.values()) for costs in options))
    byte = 0
    for last, costs in enumerate(options):
        costs[INSERT] = COSTS[INSERT] + here[_due(last)]
        best = min(EDITS, key=lambda edit: (costs.get(edit, _NEVER), edit))
        byte |= EDITS.index(best) << 2 * last
    return tuple(cost - min(here) for cost in here), byte


class Backpointers:
    """A stack of bytes that keeps at most two blocks in memory and the rest in the task's scratch file."""

    def __init__(self, block: int = 1 << 22):
        self.block, self.held, self.file = block, bytearray(), None

    def push(self, byte: int) -> None:
        self.held.append(byte)
        if len(self.held) == 2 * self.block:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.write(self.held[:self.block])
            del self.held[:self.block]

    def pop(self) -> int:
        if not self.held:
            start = self.file.seek(-self.block, 1)
            self.held = bytearray(self.file.read(self.block))
            self.file.seek(start)
        return self.held.pop()


_EDITED = ("conv_id", "turn", "role", "text", "edit", "old_role", "fault")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is done to the turns of conversations that come in both passes."""
    current, last, pointers, rest = object(), START, Backpointers(), AT_END
    rows: list[tuple] = []

    def insert_due() -> None:
        nonlocal last
        last = _due(last)
        rows.append((current, None, ROLES[last], "", INSERT, None, None))

    def close() -> None:
        while last not in ENDS:
            insert_due()

    kinds = None
    for batch in batches:
        kinds = [batch.schema.field("conv_id").type, batch.schema.field("turn").type] + [pa.string()] * 5
        for conv_id, whole, turn, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "whole", "turn", "role", "text", "fault"))):
            known = ROLES.index(role) if role in ROLES[1:] else START
            if not whole:
                if conv_id != current:
                    close()
                    current, last, rest = conv_id, START, AT_END
                rest, byte = best_edits(rest, known, fault)
                pointers.push(FAULTS.index(fault))
                pointers.push(byte)
                continue
            byte, fault = pointers.pop(), FAULTS[pointers.pop()]
            while (edit := EDITS[byte >> 2 * last & 3]) == INSERT:
                insert_due()
            if edit != DELETE:
                last = known if edit == KEEP else _due(last)
            rows.append((conv_id, turn, ROLES[last] if edit == REROLE else role, text, edit, role, fault))
        yield _batch(rows, kinds, _EDITED)
        rows.clear()
    if kinds:
        close()
        yield _batch(rows, kinds, _EDITED)


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: tuple[str, ...]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, edit, old_role, fault): every turn of the conversations (conv_id, turn,
    role, text) with what is done to it, and the inserted turns. The repaired conversation is what isn't
    deleted. A conversation's rows follow each other in order in one partition."""
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    turns = turns.select("conv_id", "turn", "role", "text", digest.alias("digest"))
    said = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", " " * 5))
    alone = F.when(F.coalesce(said, F.lit("")) == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    same = W.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    seen = turns.select("conv_id", "turn", "role", "digest", alone.alias("alone")).withColumn("times", F.row_number().over(same))
    fault = F.when((F.col("times") > 1) & ~F.col("alone").eqNullSafe(BLANK), DUPLICATE).otherwise(F.col("alone"))
    first_pass = seen.select("conv_id", F.lit(False).alias("whole"), "turn", "role", "digest", "times", fault.alias("fault"))
    second_pass = turns.withColumn("whole", F.lit(True))
    backwards = lambda column: F.desc_nulls_last(F.when(~F.col("whole"), F.col(column)))
    stream = first_pass.unionByName(second_pass, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", "whole", *map(backwards, ("turn", "role", "digest", "times")), F.asc_nulls_first("turn"), F.asc_nulls_first("role"), "digest")
    kind = {field.name: field.dataType.simpleString() for field in turns.schema}
    return stream.select("conv_id", "whole", "turn", "role", "text", "fault").mapInArrow(
        _edited, f"conv_id {kind['conv_id']}, turn {kind['turn']}, role string, text string, edit string, old_role string, fault string")


_COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of an edited stream."""
    names = ("conv_id", *_COUNTS, "audit", "repaired_sha256")
    done: list[tuple] = []
    current, open_, kinds = None, False, None

    def close() -> None:
        counts["gaps"] = 0 if first is None else latest - first + 1 - distinct
        done.append((current, *counts.values(), "".join(audit), said.hexdigest()))

    for batch in batches:
        kinds = [batch.schema.field("conv_id").type] + [pa.int64()] * len(_COUNTS) + [pa.string()] * 2
        for conv_id, turn, role, text, edit, old_role, fault in zip(*(column.to_pylist() for column in batch.columns)):
            if not open_ or conv_id != current:
                if open_:
                    close()
                current, open_ = conv_id, True
                counts, audit, said, begun = dict.fromkeys(_COUNTS, 0), [], hashlib.sha256(), False
                first = latest = before = None
                distinct = 0
            audit.append(edit[0].upper())
            counts["cost"] += COSTS[edit] + (CUT_OFF_COST if fault == TRUNCATED and edit != DELETE else 0)
            if fault:
                counts[fault] += 1
            if edit != INSERT:
                initial = (old_role or " ")[0]
                counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                if turn is not None and turn != latest:
                    first, latest, distinct = turn if first is None else first, turn, distinct + 1
            if edit != DELETE:
                said.update(("\n" * begun + f"{role}:{text}").encode())
                begun = True
        yield _batch(done, kinds, names)
        done.clear()
    if open_:
        close()
        yield _batch(done, kinds, names)


def repair_summary(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (``gaps``), turns by fault, neighbours whose roles are out of
    order (``illegal``), the repair's cost, its edits' initials in order (``audit``) and a digest of the
    repaired conversation, its turns as ``role:text`` in lines."""
    edited = repair(turns)
    conv_id = edited.schema["conv_id"].dataType.simpleString()
    return edited.mapInArrow(_summaries, f"conv_id {conv_id}, {', '.join(f'{c} bigint' for c in _COUNTS)}, audit string, repaired_sha256 string")
