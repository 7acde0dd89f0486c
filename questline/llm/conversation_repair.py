"""Repair of damaged chat conversations at the least cost, by run-length dynamic programming.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, ending with the assistant.  Turns become
symbols for their role and fault, and equal symbols in a row one run.  What a
symbol costs between any two roles is a small min-plus matrix, so a run of n is
crossed with log n cached powers of it.  The choices are then unrolled from the
costs into an audit: one letter for each edit.

Only symbols of a conversation come together in one task; its texts never do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from questline.llm.frames import mapped_schema

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# States: nothing yet, after the system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# The turn of user or assistant that may come next.
NEXT = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
ENDING = np.array([0, 2 * INSERT, INSERT, 0])
FAR = 1 << 40
SPACE = r"\x20\x09-\x0D"


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn: letter, cost and next state.

    A symbol is the initial of the role, in upper case if the text is cut
    off, or ``x`` if the turn must go.
    """
    yield "D", DELETE, state
    if symbol != "x":
        cut_off = TRUNCATED if symbol.isupper() else 0
        if state in FOLLOWS.get(symbol.lower(), ()):
            yield "K", cut_off, FOLLOWS[symbol.lower()][state]
        yield "R", REROLE + cut_off, NEXT[state]


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None]).min(1)


@lru_cache(4096)
def power(symbol: str, doublings: int) -> np.ndarray:
    """Least costs between all states over 2**doublings turns of one symbol, insertions before each included."""
    if doublings:
        half = power(symbol, doublings - 1)
        return np.minimum(_then(half, half), FAR)
    inserts, step = np.where(np.eye(4, dtype=bool), 0, FAR), np.full((4, 4), FAR)
    for state in range(4):
        inserts[state, NEXT[state]] = INSERT
        for _, cost, after in choices(symbol, state):
            step[state, after] = min(step[state, after], cost)
    return np.minimum(_then(_then(inserts, inserts), step), FAR)


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Least cost of a repair, and its edits; of several the first in the order of the alphabet."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    ahead = [ENDING]  # by run, from the last: what is still to pay from each state
    for symbol, n in reversed(runs):
        costs = ahead[-1]
        for bit in range(n.bit_length()):
            if n >> bit & 1:
                costs = (power(symbol, bit) + costs).min(1)
        ahead.append(costs)
    total, state, edits = int(ahead.pop()[START]), START, []
    for symbol, n in runs:
        left = [ahead.pop()]
        for _ in range(n):
            left.append((power(symbol, 0) + left[-1]).min(1))
        here = left.pop().tolist()
        while left:
            after = left.pop().tolist()
            while True:
                options = [(letter, to, True) for letter, cost, to in choices(symbol, state) if cost + after[to] == here[state]]
                if INSERT + here[NEXT[state]] == here[state]:
                    options.append(("I", NEXT[state], False))
                letter, state, done = min(options)
                edits.append(letter)
                if done:
                    break
            here = after
    while ENDING[state]:
        edits.append("I")
        state = NEXT[state]
    return total, "".join(edits)


def followed(symbols: str, edits: str) -> list[tuple[int | None, str | None]]:
    """Turns after the edits: number of the original turn (None: inserted) and its new role (None: as it was)."""
    turns, state, at = [], START, 0
    for edit in edits:
        if edit != "D":
            kept = FOLLOWS[symbols[at].lower()][state] if edit == "K" else NEXT[state]
            turns.append((None if edit == "I" else at, None if edit == "K" else NAMES[kept]))
            state = kept
        at += edit != "I"
    return turns


def _content(role: Column, text: Column) -> Column:
    """128 bits that stand for what was said by whom."""
    return F.struct(F.xxhash64(role, text).alias("forwards"), F.xxhash64(F.lit("back"), text, role).alias("backwards"))


PLAN = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<turn:{turn},content:struct<forwards:long,backwards:long>,role:string>>"
)


def repair_plans(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """How to repair each conversation, one row for each.

    Turns are taken in order of ``turn_col``, nulls first; equal ones by role,
    then in a fixed order.  A turn is ``blank`` (white space only), a
    ``duplicate`` (role and text were there before), or ``truncated`` (no
    closing mark), whichever comes first.  Blank and duplicate turns must go.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    don't follow each other.  ``cost`` and ``audit`` give the cheapest edits:
    K keep, R change the role, D delete, I insert an empty turn.  ``turns``
    lists what is left.  Null roles and texts count as empty; a null
    ``conv_col`` is a conversation of its own.  An empty table has no plans.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    blank, closed = ~text.rlike(f"[^{SPACE}]"), text.rlike(rf"[.!?][{SPACE}]*\z")
    compact = turns.select(
        F.col(conv_col), F.col(turn_col).alias("turn"), role.alias("role"), _content(role, text).alias("content"),
        F.when(blank, "b").when(closed, "").otherwise("t").alias("fault"),
    )
    schema = mapped_schema(turns, [conv_col], PLAN.format(turn=turns.schema[turn_col].dataType.simpleString()))
    arrow_schema = to_arrow_schema(schema)

    def plan(rows: list[dict]) -> dict:
        seen, symbols, counts = set(), [], {"b": 0, "d": 0, "t": 0, "": 0}
        initials = [r["role"][:1] for r in rows]
        for row, initial in zip(rows, initials):
            said = tuple(row["content"].values())
            fault = row["fault"] if row["fault"] == "b" or said not in seen else "d"
            seen.add(said)
            counts[fault] += 1
            known = initial if initial in FOLLOWS else "o"
            symbols.append("x" if fault in ("b", "d") else known.upper() if fault == "t" else known)
        symbols = "".join(symbols)
        cost, audit = cheapest_edits(symbols)
        numbers = {r["turn"] for r in rows} - {None}
        left = [
            {"turn": None, "content": None, "role": role} if at is None else {"turn": rows[at]["turn"], "content": rows[at]["content"], "role": role}
            for at, role in followed(symbols, audit)
        ]
        return {
            conv_col: rows[0][conv_col], "gaps": int(max(numbers) - min(numbers)) + 1 - len(numbers) if numbers else 0,
            "blank": counts["b"], "duplicate": counts["d"], "truncated": counts["t"],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit, "turns": left,
        }

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ordered():
            for batch in batches:
                yield from batch.to_pylist()

        done = []
        for _, rows in groupby(ordered(), key=lambda r: r[conv_col]):
            done.append(plan(list(rows)))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, arrow_schema)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, arrow_schema)

    order = [F.col(conv_col), F.col("turn").asc_nulls_first(), "role", "content"]
    return compact.repartition(conv_col).sortWithinPartitions(*order).mapInArrow(plans, schema)


def repaired_turns(
    turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The conversations after their repair: ``conv_col``, ``place`` (from 0), ``role`` and ``text``.

    ``plans`` is what ``repair_plans`` returned, written to storage.
    Conversations of which nothing is left have no rows.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    said = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("old_role"), text.alias("text")).distinct()
    said = said.withColumn("content", _content(F.col("old_role"), F.col("text")))
    left = plans.select(conv_col, F.posexplode("turns").alias("place", "left"))
    same = left[conv_col].eqNullSafe(said["conv"]) & F.col("left.turn").eqNullSafe(said["turn"]) & (F.col("left.content") == said["content"])
    return left.join(said, same, "left").select(
        conv_col, "place", F.coalesce("left.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
