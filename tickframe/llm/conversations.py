"""Repairs the structure of chat conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by one or
more exchanges of a user turn and an assistant turn. Turns are read in the
order of ``turn`` (nulls first; ties by role and text). Each turn is kept (K,
free), given the role user or assistant (R, 2) or deleted (D, 3), and turns
without text may be inserted anywhere (I, 2). Blank turns and repeats of an
earlier turn must go; a turn that stays although its text breaks off costs 1
more.

The cheapest repair is found by Knuth's lightest derivation. An item says that
the last ``left`` turns complete a conversation from a given state; an edit
derives one item from another, and an agenda pops the items by cost until the
whole conversation is derived. Among equal costs the repair whose letters come
first in ASCII order wins. Audits are built from their ends, so for one item the
first letter alone decides between equal costs.

Missing roles and texts count as one blank. Rows without a conversation id form
one conversation. Any role that does not begin with s, u or a must be changed or
go, an empty one included. An empty table gives empty results, and other
columns of the input are not looked at.

Turns of a conversation stream through one task in order. Only one byte a turn
is held there, besides the agenda, so a very long conversation fits.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SOUND, BREAKS_OFF, REPEAT, BLANK = range(4)

# What a turn of each kind leads to: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_EARLIER = {state: [(a, kind) for (a, kind), b in _NEXT.items() if b == state] for state in range(4)}
_ROLES = {"u": "user", "a": "assistant"}


def lightest_repair(kinds: str, faults: bytes) -> tuple[int, str]:
    """The cost and the edits of the cheapest repair of one conversation.

    ``kinds`` holds the first letter of each turn's role, ``faults`` its first fault.
    """
    total = len(kinds)
    edits = bytearray(4 * (total + 1))
    agenda = [(0, 0, "", 0), (0, 0, "", 3)]
    while True:
        cost, left, edit, state = heapq.heappop(agenda)
        if edits[4 * left + state]:
            continue
        edits[4 * left + state] = ord(edit or "-")
        if left == total and state == 0:
            return cost, _audit(edits, kinds)
        for before, kind in _EARLIER[state]:
            if kind in _ROLES:
                heapq.heappush(agenda, (cost + 2, left, "I", before))
        if left == total:
            continue
        turn = total - left - 1
        heapq.heappush(agenda, (cost + 3, left + 1, "D", state))
        if faults[turn] < REPEAT:
            for before, kind in _EARLIER[state]:
                if kind == kinds[turn]:
                    heapq.heappush(agenda, (cost + faults[turn], left + 1, "K", before))
                if kind in _ROLES:
                    heapq.heappush(agenda, (cost + faults[turn] + 2, left + 1, "R", before))


def _audit(edits: bytearray, kinds: str) -> str:
    audit, state, left = [], 0, len(kinds)
    while chr(edits[4 * left + state]) != "-":
        edit = chr(edits[4 * left + state])
        audit.append(edit)
        if edit != "D":
            state = _NEXT[state, kinds[len(kinds) - left] if edit == "K" else _given(state)]
        left -= edit != "I"
    return "".join(audit)


def _given(state: int) -> str:
    """The kind of turn that an edit puts after ``state``."""
    return "a" if state == 2 else "u"


def _turns(turns: DataFrame) -> DataFrame:
    """The turns with their place in the order, whose long texts are told apart by a hash."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 64).alias("head"), F.xxhash64(text).alias("sum"))


_ORDER = ["turn", "role", "head", "sum"]


def plans(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and edits of its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last one;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbours that cannot follow each other.
    """
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    same = Window.partitionBy("conv_id", "role", "head", "sum", "size").orderBy("turn")
    rows = _turns(turns).select("conv_id", *_ORDER, F.length("text").alias("size"), (end == "").alias("blank"),
                                F.right(end, F.lit(1)).isin(".", "!", "?").alias("ends"))
    rows = rows.withColumn("copy", F.row_number().over(same))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, REPEAT)
             .when(~F.col("ends"), BREAKS_OFF).otherwise(SOUND))
    kind = F.substring("role", 1, 1)
    kind = F.when(kind.isin("s", "u", "a"), kind).otherwise("-")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *_ORDER, "copy")
    schema = (f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, "
              "truncated long, illegal long, cost long, audit string")
    return ordered.select("conv_id", F.col("turn").cast("long"), kind, fault).mapInArrow(_plan, schema)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, kinds, faults, numbers = None, [], bytearray(), []

    def finished() -> list:
        text = "".join(kinds)
        illegal = sum(text[i:i + 2] not in ("su", "ua", "au") for i in range(len(text) - 1))
        first, last, distinct = numbers
        return [*current, last - first + 1 - distinct if distinct else 0, faults.count(BLANK), faults.count(REPEAT),
                faults.count(BREAKS_OFF), illegal, *lightest_repair(text, bytes(faults))]

    for batch in batches:
        out = []
        for conv, turn, kind, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if current != (conv,):
                if current:
                    out.append(finished())
                current, kinds, faults, numbers = (conv,), [], bytearray(), [turn, turn, 0]
            if turn is not None and (not numbers[2] or turn != numbers[1]):
                numbers = [turn if not numbers[2] else numbers[0], turn, numbers[2] + 1]
            kinds.append(kind)
            faults.append(fault)
        kind_of_id = batch.schema.field(0).type
        if out:
            yield _batch(out, kind_of_id)
    if current:
        yield _batch([finished()], kind_of_id)


def _batch(rows: list, kind_of_id: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds = [kind_of_id, *[pa.int64()] * 6, pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def repaired(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired conversations, one row (conv_id, position, role, text) per turn.

    ``plan`` is what :func:`plans` gives for the same turns. The rows of a
    conversation come together and in order.
    """
    rows = _turns(turns).select("conv_id", F.lit(1).alias("part"), F.lit(None).cast("string").alias("audit"),
                                *_ORDER, "text")
    heads = plan.select("conv_id", F.lit(0).alias("part"), "audit")
    ordered = (heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", "part", *_ORDER))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string"
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_edit, schema)


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, state, position = None, "", 0, 0, 0
    for batch in batches:
        out = []

        def put(kind: str, role: str, text: str) -> None:
            nonlocal state, position
            out.append((conv, position, role, text))
            state, position = _NEXT[state, kind], position + 1

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                at += 1
                put(_given(state), _ROLES[_given(state)], "")

        for conv_id, edits, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                conv, audit, at, state, position = conv_id, edits, 0, 0, 0
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                put(role[0], role, text)
            elif edit == "R":
                put(_given(state), _ROLES[_given(state)], text)
            insert()
        if out:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                             ["conv_id", "position", "role", "text"])


def digests(conversations: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, newline-joined.

    Takes the result of :func:`repaired` as it is, with the rows of a conversation together.
    """
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(_digest, f"conv_id {kind}, sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    for batch in batches:
        out = []
        for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if digest:
                    out.append((conv, digest.hexdigest()))
                conv, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        kinds = [batch.schema.field(0).type, pa.string()]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["conv_id", "sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((conv, digest.hexdigest()), kinds)],
                                         ["conv_id", "sha256"])
