"""Cheapest repair of conversations whose turns are damaged.

A sound conversation is empty, or has an optional system turn and then user and
assistant turns in pairs. Turns are kept, get another role or are deleted, and
missing ones are inserted. The cheapest edits come from a dynamic program over
four states of the repaired conversation. Its backward costs are stored only at
about every square root of the turns; the blocks between are computed again
while the edits are read off forward, so a long conversation takes little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmigrate.llm.common import sliced

REROLE, DELETE, INSERT, TRUNCATED_TURN = 3, 4, 3, 3

# The last turn of the repaired conversation so far.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
# The state after one more user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)

# First fault of a turn. A turn's code is 4 * fault + the state that its role leads to (0: none).
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE = " \t\n\x0b\x0c\r"
# Role pairs that may follow each other, by state.
LEGAL = np.zeros((4, 4), dtype=bool)
LEGAL[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True

Costs = tuple[int, int, int, int]
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[DUE[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


# Costs of ending in each state: only nothing or an assistant turn may be last.
END = _with_inserts([0, 99, 99, 0])


def _choices(code: int, state: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next state) of what can be done with a turn, by initial."""
    fault, role = divmod(code, 4)
    found = [("D", DELETE, state)]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_TURN * (fault == TRUNCATED)
    if role == DUE[state] or (role == SYSTEM and state == START):
        found.append(("K", extra, role))
    return [*found, ("R", REROLE + extra, DUE[state])]


@lru_cache(maxsize=None)
def _before(code: int, after: Costs) -> Costs:
    """Costs from before a turn to the end, given those from after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _choices(code, s)) for s in range(4)])


@lru_cache(maxsize=None)
def _step(code: int, after: Costs) -> tuple[Costs, int]:
    """``_before`` with its least cost taken out, which keeps the number of different vectors small."""
    costs = _before(code, after)
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=None)
def _edits(code: int, after: Costs, state: int) -> tuple[str, int]:
    """The least initials of cheapest edits up to and including a turn, and the state they lead to."""
    costs, done = _before(code, after), ""
    while True:
        tight = [(letter, to) for letter, cost, to in _choices(code, state) if cost + after[to] == costs[state]]
        if tight and tight[0][0] < "I" or costs[state] != INSERT + costs[DUE[state]]:
            return done + tight[0][0], tight[0][1]
        done, state = done + "I", DUE[state]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest edits of turns with these codes.

    Of equally cheap edits, those with the least initials are taken.
    """
    block = isqrt(len(codes)) + 1
    starts = range(0, len(codes), block)
    costs, total, checkpoints = END, 0, []
    for start in reversed(starts):
        checkpoints.append(costs)
        for code in reversed(codes[start : start + block]):
            costs, least = _step(code, costs)
            total += least
    total += costs[START]
    state, found = START, []
    for start in starts:
        part = codes[start : start + block]
        after = [checkpoints.pop()]
        for code in reversed(part[1:]):
            after.append(_step(code, after[-1])[0])
        for code in part:
            letters, state = _edits(code, after.pop(), state)
            found.append(letters)
    return total, "".join(found) + "I" * (END[state] // INSERT)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of counts and edits for each conversation, from its (conv_id, turn, code) in order.

    A null code only names the conversation. One byte is held for each turn.
    """
    names = ["conv_id", *COUNTS, "audit"]
    conv, codes, turns, like = None, None, [], pa.int64()

    def closed() -> list:
        own = np.frombuffer(bytes(codes), np.uint8)
        faults, roles = own // 4, own % 4
        cost, audit = cheapest_edits(bytes(codes))
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        counts = [int((faults == f).sum()) for f in (BLANK, DUPLICATE, TRUNCATED)]
        return [conv, gaps, *counts, int((~LEGAL[roles[:-1], roles[1:]]).sum()), cost, audit]

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * len(names)
        types = [like, *[pa.int64()] * len(COUNTS), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        done, like = [], batch.schema.field(0).type
        for own, turn, code in zip(*(c.to_pylist() for c in batch.columns)):
            if codes is None or own != conv:
                if codes is not None:
                    done.append(closed())
                conv, codes, turns = own, bytearray(), []
            if code is None:
                continue
            codes.append(code)
            if turn is not None:
                # First, last and number of different turns.
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
        yield rows(done)
    if codes is not None:
        yield rows([closed()])


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the checksum of the repaired conversation to the row of counts that precedes its turns."""
    head, names = None, None

    def line(role: bytes, text: bytes) -> None:
        nonlocal lines
        digest.update(b"\n" * bool(lines) + role + b":")
        digest.update(text)
        lines += 1

    def insert_until_turn() -> str:
        nonlocal state
        for letter in letters:
            if letter != "I":
                return letter
            state = DUE[state]
            line(ROLES[state].encode(), b"")
        return ""

    for batch in sliced(batches):
        done, names = [], [n for n in batch.schema.names if n not in ("role", "text")]
        like = [batch.schema.field(n).type for n in names]
        counts = list(zip(*(batch.column(n).to_pylist() for n in names)))
        for row, role, text in zip(counts, batch.column("role").to_pylist(), batch.column("text").to_pylist()):
            # Only rows of counts have an audit; it is their last column.
            if row[-1] is not None:
                if head is not None:
                    insert_until_turn()
                    done.append([*head, digest.hexdigest()])
                head, digest, lines, letters, state = row, sha256(), 0, iter(row[-1]), START
                continue
            letter = insert_until_turn()
            if letter == "K":
                state = {b"s": SYSTEM, b"u": USER, b"a": ASSISTANT}[role[:1]]
                line(role, text)
            elif letter == "R":
                state = DUE[state]
                line(ROLES[state].encode(), text)
        yield _repaired(done, names, like)
    if head is not None:
        insert_until_turn()
        yield _repaired([[*head, digest.hexdigest()]], names, like)


def _repaired(done: list[list], names: list[str], like: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [()] * (len(names) + 1)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [*like, pa.string()])], [*names, "repaired_sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, nulls first, and within one by role and a
    digest of the text. ``blank``, ``duplicate`` and ``truncated`` count turns
    by their first fault, ``illegal`` adjacent roles that can't follow each
    other, and ``gaps`` the missing turn numbers. ``cost`` and ``audit`` are
    those of ``cheapest_edits``, and ``repaired_sha256`` is the checksum of the
    repaired turns as lines ``role:text``.

    A null role or text counts as one space: such a turn gets a role or is
    deleted. Rows without a conv_id are one conversation. ``conversations``
    (conv_id) names more that must be listed; without turns they have no
    faults and nothing to repair. Other columns aren't read.

    The texts are shuffled once. A task holds one letter for each turn of the
    conversation at hand, which its audit needs in any case, and no texts.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    ).withColumn("digest", F.unhex(F.md5("text")))
    visible, initial = F.rtrim("text", F.lit(WHITE)), F.substring("role", 1, 1)
    ended = F.substring(visible, -1, 1).isin(".", "!", "?")
    # Only short columns are shuffled to find the edits.
    short = rows.select(
        "conv_id", "turn", "role", "digest",
        F.when(visible == "", BLANK).when(ended, SOUND).otherwise(TRUNCATED).alias("fault"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0).alias("state"),
    )
    if conversations is not None:
        short = short.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    turn = F.asc_nulls_first("turn")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(turn))
    fault = F.when((copy > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    coded = short.repartition("conv_id").withColumn("code", 4 * fault + F.col("state"))
    ordered = coded.sortWithinPartitions("conv_id", turn, "role", "digest")
    conv = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv}, {', '.join(f'{c} bigint' for c in COUNTS)}, audit string"
    judged = ordered.select("conv_id", "turn", "code").mapInArrow(_judge, schema)

    texts = rows.select("conv_id", "turn", F.col("role").cast("binary"), F.col("text").cast("binary"), "digest")
    both = texts.unionByName(judged, allowMissingColumns=True).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), turn, "role", "digest")
    return both.select("conv_id", *COUNTS, "role", "text", "audit").mapInArrow(_rewrite, f"{schema}, repaired_sha256 string")
