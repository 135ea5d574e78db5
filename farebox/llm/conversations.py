"""Repair of damaged conversations with the cheapest edits.

A sound conversation may open with a system turn and then alternates between user and
assistant, the assistant last. Turns that are blank, repeat an earlier turn or break off
are faults. Each turn is kept (K), given another role (R) or deleted (D), and turns
without text can be inserted (I); an audit lists these edits in order.

The cheapest edits follow from costs worked out backwards, turn by turn: what the rest
of the conversation costs from each state (nothing yet, after a system, user or assistant
turn). Conversations are cut into chunks that do this side by side. A chunk starts from
guessed costs at its end; fix-up passes run it again where the chunk behind it gives
others. Costs that differ by a constant lead to the same edits, and soon do so whatever
they started from, so few passes are needed.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3  # costs; keeping a sound turn is free
SOUND, BLANK, REPEATED, BROKEN_OFF = range(4)
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Cost from each state when no turn is left: a conversation must not end after a system or user turn.
AT_END = (0, 2 * INSERT, INSERT, 0)
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _answer(state: int) -> int:
    """The state after an inserted turn or one with a new role."""
    return ASSISTANT if state == USER else USER


@cache
def cheapest_edit(turn: int, state: int, later: tuple[int, ...]) -> tuple[int, str, int]:
    """(cost with all that follows, edits up to and with this turn, next state).

    ``turn`` is its role's code plus four times its fault, ``later`` the cost of what
    follows from each state. Of equally cheap edits the first in ASCII order is taken.
    """
    role, fault = turn % 4, turn // 4
    found = []
    for inserted in range(3):
        edits, cost = "I" * inserted, INSERT * inserted
        found.append((cost + DELETE + later[state], edits + "D", state))
        if fault in (SOUND, BROKEN_OFF):
            cost += TRUNCATED * (fault == BROKEN_OFF)
            found.append((cost + REROLE + later[_answer(state)], edits + "R", _answer(state)))
            if role + 1 == (SYSTEM if state == NOTHING and role == 0 else _answer(state)):
                found.append((cost + later[role + 1], edits + "K", role + 1))
        state = _answer(state)
    return min(found)


@cache
def costs_before(turn: int, later: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each state before a turn, less the smallest of them."""
    costs = [cheapest_edit(turn, state, later)[0] for state in range(4)]
    return tuple(c - min(costs) for c in costs)


def with_faults(turns: DataFrame) -> DataFrame:
    """Add ``same``, a fingerprint of role and text, and ``kind``, the role's code plus four times the fault.

    Roles count by their initial: 0 for system, 1 for user, 2 for assistant, 3 for any other.
    """
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(body == "", BLANK).when(F.right(body, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(BROKEN_OFF))
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    same = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    return turns.withColumn("same", same).withColumn("kind", (role + 4 * fault).cast("int"))


def _clean(turns: DataFrame) -> DataFrame:
    """The four columns of interest of all turns in a conversation, with a missing role or text as a space."""
    return turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def cut_chunks(turns: DataFrame) -> DataFrame:
    """Runs of consecutive turns of one conversation: their order, ``kinds`` (a byte each) and turn numbers.

    Equal turns are counted before they are shuffled, and texts stay behind. Ranges of
    (conversation, turn) go to tasks, so a huge conversation is spread over many.
    """
    place = F.struct(F.col("turn").isNotNull(), "turn")
    copies = with_faults(_clean(turns)).groupBy("conv_id", "turn", "same", "kind").agg(F.count(F.lit(1)).alias("n"))
    first = copies.groupBy("conv_id", "same").agg(F.min(place).alias("first"))
    ordered = (copies.join(first, ["conv_id", "same"]).withColumn("repeated", F.col("first") < place)
               .repartitionByRange("conv_id", "turn", "same").sortWithinPartitions("conv_id", "turn", "same")
               .select("conv_id", "turn", "kind", "n", "repeated"))

    def cut(batches):
        seq = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            kind, n, repeated = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("kind", "n", "repeated"))
            ids = batch.column("conv_id")
            new = np.append(True, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False))
            starts = np.append(np.flatnonzero(new), batch.num_rows)
            kinds = np.repeat(kind, n)
            ends = np.cumsum(n)
            again = np.ones(len(kinds), bool)
            again[ends - n] = repeated
            kinds = np.where(again & (kinds // 4 != BLANK), kinds % 4 + 4 * REPEATED, kinds).astype(np.uint8)
            turn = batch.column("turn").to_pylist()
            rows = []
            for a, b in zip(starts[:-1], starts[1:]):
                numbers = sorted({t for t in turn[a:b] if t is not None})
                rows.append((kinds[ends[a] - n[a]:ends[b - 1]].tobytes(), numbers[0] if numbers else None,
                             numbers[-1] if numbers else None, len(numbers)))
            part = TaskContext.get().partitionId()
            columns = list(zip(*rows))
            yield pa.record_batch(
                [ids.take(pa.array(starts[:-1])), pa.array([part] * len(rows), pa.int32()),
                 pa.array(range(seq, seq + len(rows)), pa.int32()), pa.array(columns[0], pa.binary()),
                 *[pa.array(c, pa.int64()) for c in columns[1:]]],
                ["conv_id", "part", "seq", "kinds", "first_turn", "last_turn", "n_turns"])
            seq += len(rows)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(cut, f"conv_id {id_type}, part int, seq int, kinds binary, first_turn long, "
                                   "last_turn long, n_turns long")


def _run_back(batches):
    """Fill in each chunk's costs at its front from those at its end."""
    for batch in batches:
        front = []
        for kinds, later in zip(batch.column("kinds").to_pylist(), batch.column("at_end").to_pylist()):
            later = tuple(later)
            for turn in reversed(kinds):
                later = costs_before(turn, later)
            front.append(list(later))
        at = batch.schema.get_field_index("at_front")
        yield batch.set_column(at, batch.schema.field(at), pa.array(front, batch.schema.field(at).type))


def settle_costs(chunks: DataFrame) -> DataFrame:
    """Add ``at_end``, the cost from each state behind every chunk, up to a constant.

    All chunks run from the costs of an ended conversation. Those whose follower
    disagrees run again, until all agree.
    """
    ended = F.array(*[F.lit(c) for c in AT_END])
    chunks = chunks.withColumn("at_end", ended).withColumn("at_front", F.lit(None).cast("array<int>"))
    solved = stored(chunks.mapInArrow(_run_back, chunks.schema), "conversation-costs")
    in_order = Window.partitionBy("conv_id").orderBy("part", "seq")
    while True:
        follower = F.coalesce(F.lead("at_front").over(in_order), ended)
        checked = solved.withColumn("follower", follower)
        if checked.where(F.col("follower") != F.col("at_end")).isEmpty():
            return solved.drop("at_front")
        checked = stored(checked, "conversation-costs")
        agrees = F.col("follower") == F.col("at_end")
        again = checked.where(~agrees).withColumn("at_end", F.col("follower")).drop("follower")
        solved = stored(checked.where(agrees).drop("follower").union(again.mapInArrow(_run_back, again.schema)),
                        "conversation-costs")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns come in the order
    of ``turn``, nulls first, equal ones in a fixed order. Returns ``conv_id``, ``gaps``
    (turn numbers left out), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbours whose roles cannot follow each other),
    ``cost`` and ``audit``.

    A null role or text counts as a space, so the turn is blank or of no known role;
    turns with a null ``conv_id`` are left out.
    Very long texts are read whole, repeated rows are duplicates, other columns are not
    looked at, and an empty table gives no rows.
    """
    chunks = settle_costs(stored(cut_chunks(turns), "conversation-chunks"))

    def trace(batches):
        own = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if own is None or own.conv_id != row["conv_id"]:
                    if own is not None:
                        done.append(own.result())
                    own = _Audit(row["conv_id"])
                own.add(row)
            yield _audit_batch(done, batch.schema.field("conv_id").type)
        if own is not None:
            yield _audit_batch([own.result()], batch.schema.field("conv_id").type)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (chunks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq").mapInArrow(
        trace, f"conv_id {id_type}, {', '.join(f'{c} long' for c in AUDIT_COUNTS)}, audit string"))


AUDIT_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audit_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * (len(AUDIT_COUNTS) + 2)
    types = [id_type, *[pa.int64()] * len(AUDIT_COUNTS), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                           ["conv_id", *AUDIT_COUNTS, "audit"])


class _Audit:
    """The audit of one conversation, extended chunk by chunk."""

    def __init__(self, conv_id):
        self.conv_id, self.state, self.edits = conv_id, NOTHING, []
        self.first_turn = self.last_turn = self.last_kind = None
        self.n_turns = self.illegal = self.cost = 0
        self.faults = [0] * 4

    def add(self, chunk: dict):
        kinds = chunk["kinds"]
        costs = [tuple(chunk["at_end"])]
        for turn in reversed(kinds):
            costs.append(costs_before(turn, costs[-1]))
        costs.pop()
        for turn in kinds:
            before = self.state
            _, edits, self.state = cheapest_edit(turn, before, costs.pop())
            self.edits.append(edits)
            self.faults[turn // 4] += 1
            self.cost += (INSERT * (len(edits) - 1) + {"D": DELETE, "R": REROLE, "K": 0}[edits[-1]]
                          + TRUNCATED * (turn // 4 == BROKEN_OFF and edits[-1] != "D"))
            if self.last_kind is not None:
                self.illegal += (self.last_kind % 4, turn % 4) not in ((0, 1), (1, 2), (2, 1))
            self.last_kind = turn
        if chunk["n_turns"]:
            self.n_turns += chunk["n_turns"] - (chunk["first_turn"] == self.last_turn)
            self.first_turn = chunk["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = chunk["last_turn"]

    def result(self) -> tuple:
        rest = AT_END[self.state]
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        return (self.conv_id, gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[BROKEN_OFF], self.illegal,
                self.cost + rest, "".join(self.edits) + "I" * (rest // INSERT))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    ``audits`` comes from ``audit_conversations`` of the same turns. A task reads each of
    its conversations from first to last turn without holding it, and returns its turns
    together and in order.
    """
    texts = with_faults(_clean(turns)).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "same",
                                              "role", "text")
    heads = audits.select("conv_id", "audit", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("turn", turns.schema["turn"].dataType), ("same", "binary"), ("role", "string"), ("text", "string"))])
    in_order = heads.union(texts).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "same").select("conv_id", "audit", "role", "text")

    def repair(batches):
        for batch in batches:
            done = []
            for conv_id, own_audit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if own_audit is not None:
                    audit, at, position, last = own_audit, 0, 0, ""
                    of_turns = len(audit.rstrip("I"))  # turns inserted behind the last one come after
                    continue
                end = at
                while audit[end] == "I":
                    end += 1
                end = end + 1 if end + 1 < of_turns else len(audit)
                edits, at = audit[at:end], end
                for edit in edits:
                    if edit == "D":
                        continue
                    new_role = role if edit == "K" else "assistant" if last == "u" else "user"
                    done.append((conv_id, position, new_role, "" if edit == "I" else text))
                    position, last = position + 1, new_role[0]
            columns = list(zip(*done)) or [[]] * 4
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                  ["conv_id", "position", "role", "text"])
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return in_order.mapInArrow(repair, f"conv_id {id_type}, position long, role string, text string")


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` of the lines ``role:text``, straight from ``repair_conversations``."""
    def digest(batches):
        own, total = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if total is not None:
                        done.append((own, total.hexdigest()))
                    own, total = conv_id, hashlib.sha256()
                else:
                    total.update(b"\n")
                total.update(f"{role}:{text}".encode())
            yield _digest_batch(done, batch)
        if total is not None:
            yield _digest_batch([(own, total.hexdigest())], batch)
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")


def _digest_batch(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, sums = zip(*rows) if rows else ([], [])
    return pa.record_batch([pa.array(ids, batch.schema.field("conv_id").type), pa.array(sums, pa.string())],
                           ["conv_id", "repaired_sha256"])
