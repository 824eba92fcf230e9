"""Repairing conversations with the fewest changes that make the turns alternate.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept (K), given the other speaker (R) or deleted (D),
and empty turns can be inserted (I) anywhere; the cheapest edits win, and among
equally cheap ones those whose letters come first in the alphabet.

What a turn may follow depends only on the turn before it, so a conversation is a
walk through four states. The costs of finishing from each state are computed from
the end backwards, but stored only at every square root of the length; walking
forward, they are computed again for one block at a time. A conversation of any
length thus needs a byte for each turn and little more.

Spark shuffles turns by conversation twice, both times sorted and read as a stream:
first without their texts to find the edits, then with them to write the result.
No conversation is ever gathered in memory. One that holds many of all turns is
still read in order by one task, as the digest of its text demands.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from legwise.llm.texts import column

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# States: nothing yet, after a system, a user and an assistant turn. Which turn may come next:
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
# The user or assistant turn that can be inserted, or made of another turn, in each state.
NEXT = (USER, USER, ASSISTANT, USER)
SPEAKER = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)

# Faults of a turn; the first that fits counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Initials of roles that have a place in a conversation. A turn's code is 4 * (place here, from 1 on) + fault.
INITIALS = "sua"

WHITE_SPACE = " \t\n\x0B\f\r"

Costs = tuple[float, ...]


@lru_cache
def choices(code: int) -> tuple[tuple[tuple[str, float, int], ...], ...]:
    """For each state the edits of a turn with this code: letter, cost, next state."""
    initial, fault = divmod(code, 4)
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    found = []
    for state in range(4):
        edits = [(DELETE, COSTS[DELETE], state)]
        if fault not in (BLANK, DUPLICATE):
            kept = FOLLOWS[state].get(INITIALS[initial - 1]) if initial else None
            if kept is not None:
                edits.append((KEEP, COSTS[KEEP] + extra, kept))
            edits.append((REROLE, COSTS[REROLE] + extra, NEXT[state]))
        found.append(tuple(edits))
    return tuple(found)


def with_insertions(costs: Iterable[float]) -> Costs:
    """The costs of finishing when empty turns may be inserted first; two are always enough."""
    known = tuple(costs)
    for _ in range(2):
        known = tuple(min(known[s], COSTS[INSERT] + known[NEXT[s]]) for s in range(4))
    return known


AT_END = with_insertions(0 if s in COMPLETE else inf for s in range(4))


def before(code: int, after: Costs) -> Costs:
    return with_insertions(min(cost + after[to] for _, cost, to in edits) for edits in choices(code))


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the edits for turns given by their codes."""
    block = isqrt(len(turns)) + 1
    costs = AT_END
    checkpoints = {len(turns): costs}
    for i in reversed(range(len(turns))):
        costs = before(turns[i], costs)
        if i % block == 0:
            checkpoints[i] = costs
    total, state, letters = costs[START], START, []
    for start in range(0, len(turns), block):
        end = min(start + block, len(turns))
        known = [checkpoints[end]]
        for i in reversed(range(start, end)):
            known.append(before(turns[i], known[-1]))
        for i in range(start, end):
            now = known.pop()
            after, letter = known[-1], INSERT
            while letter == INSERT:
                tight = [(name, to) for name, cost, to in choices(turns[i])[state] if cost + after[to] == now[state]]
                if COSTS[INSERT] + now[NEXT[state]] == now[state]:
                    tight.append((INSERT, NEXT[state]))
                letter, state = min(tight)
                letters.append(letter)
    while state not in COMPLETE:
        letters.append(INSERT)
        state = NEXT[state]
    return int(total), "".join(letters)


PLAN = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
PLAN_TYPES = pa.schema([(c, pa.string() if c == "audit" else pa.int64()) for c in PLAN])
RESULT_TYPES = PLAN_TYPES.append(pa.field("repaired_sha256", pa.string()))
BATCH_ROWS = 1000


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows of sorted batches by their first column, one at a time."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def plan_repair(conv_id: int | None, rows: Iterable[tuple]) -> tuple:
    """Faults and edits of a conversation, from its rows (conv_id, turn, code) in order."""
    turns = bytearray()
    different, first, last = 0, None, None
    for _, turn, code in rows:
        turns.append(code)
        if turn is not None and turn != last:
            different, first, last = different + 1, turn if first is None else first, turn
    gaps = last - first + 1 - different if different else 0
    faults = Counter(code % 4 for code in turns)
    sound = {tuple(map(INITIALS.index, pair)) for pair in ("su", "ua", "au")}
    illegal = sum((a // 4 - 1, b // 4 - 1) not in sound for a, b in pairwise(turns))
    return conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, *cheapest_edits(bytes(turns))


def repaired_lines(edits: str, rows: Iterable[tuple[str, str]]) -> Iterator[str]:
    """The conversation after its edits, as role:text."""
    state, letters = START, iter(edits)
    for role, text in rows:
        while (letter := next(letters)) == INSERT:
            state = NEXT[state]
            yield f"{SPEAKER[state]}:"
        if letter == KEEP:
            state = FOLLOWS[state][role[0]]
            yield f"{role}:{text}"
        elif letter == REROLE:
            state = NEXT[state]
            yield f"{SPEAKER[state]}:{text}"
    for _ in letters:
        state = NEXT[state]
        yield f"{SPEAKER[state]}:"


def digest_repaired(rows: Iterator[tuple]) -> tuple:
    """The plan of a conversation, which is its first row, and the digest of what it makes of the others."""
    *_, plan = next(rows)
    digest = hashlib.sha256()
    for i, line in enumerate(repaired_lines(plan["audit"], ((role, text) for _, role, text, _ in rows))):
        digest.update((f"\n{line}" if i else line).encode("utf-8", "surrogatepass"))
    return *(plan[c] for c in PLAN), digest.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, its faults, the cheapest edits and the digest of the result.

    ``turns`` has conv_id, turn, role and text; turns without a number come
    first, those with equal numbers in order of role and text. ``gaps`` counts
    missing numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their
    first fault, ``illegal`` neighbours that may not follow each other. ``audit``
    has a letter for each edit. A null role or text is empty. Repeated rows are
    duplicates, a null conv_id is a conversation of its own, other columns are
    ignored and an empty table gives an empty result.
    """
    known = turns.select(column(turns, "conv_id").cast("long").alias("conv_id"),
                         column(turns, "turn").cast("long").alias("turn"),
                         *[F.coalesce(column(turns, c), F.lit("")).alias(c) for c in ("role", "text")])
    known = known.withColumn("digest", F.unhex(F.sha2("text", 256)))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]

    ending = F.col("ending")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(ending == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.array_position(F.array(*map(F.lit, INITIALS)), F.substring("role", 1, 1))
    faults = known.withColumn("ending", F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)).drop("text")
    faults = faults.withColumn("copy", copy).select(
        "conv_id", "turn", "role", "digest", "copy", (4 * initial + fault).cast("int").alias("code"))
    plans = (faults.repartition("conv_id").sortWithinPartitions(*order, "copy").select("conv_id", "turn", "code")
             .mapInArrow(lambda batches: in_batches((plan_repair(*c) for c in conversations(batches)), PLAN_TYPES),
                         from_arrow_schema(PLAN_TYPES)))

    # Each conversation's plan travels to its texts and is sorted before them.
    rows = known.withColumns({"is_text": F.lit(True), "plan": F.lit(None)}).unionByName(
        plans.select("conv_id", F.lit(False).alias("is_text"), F.struct(*PLAN).alias("plan")), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_text", *order[1:])
            .select("conv_id", "role", "text", "plan")
            .mapInArrow(lambda batches: in_batches((digest_repaired(rows) for _, rows in conversations(batches)),
                                                   RESULT_TYPES), from_arrow_schema(RESULT_TYPES)))
