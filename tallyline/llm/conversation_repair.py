"""Find faulty turns in chat conversations, and repair their structure with the cheapest edits.

Turns are sorted across the cluster by conversation and turn, so that tasks meet whole conversations in their
batches and repair them at once.  Where a batch begins or ends, and in very long conversations, only a piece is
at hand.  Pieces are repaired together: each is first reduced to the costs from every state at its start to
every state at its end, then chaining these tells each piece what follows it and in which state it starts.
No task holds all turns of a long conversation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.turn_edits import END, USER, cheapest_edits, costs_before
from tallyline.sources.tables import shared_folder, stored

PIECE_TURNS = 1000
_SPACES = " \t\n\x0b\x0c\r"
_TURNS = "turns array<struct<turn:long,role:string,text:string>>"
_FACTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
REPAIRED = f"conv_id long, piece long, {_FACTS}, edits string, {_TURNS}"


def examined(turns: list[dict], repeated: set[int]) -> tuple[str, tuple[int, int, int]]:
    """Each turn as a letter of ``turn_edits``, and the number of blank, duplicate and truncated turns.

    ``repeated`` holds the positions of turns whose role and text came before.
    """
    letters, blank, duplicate, truncated = [], 0, 0, 0
    for at, turn in enumerate(turns):
        text = turn["text"].rstrip(_SPACES)
        letter = turn["role"][0] if turn["role"].startswith(("s", "u", "a")) else "o"
        if not text:
            letter, blank = "x", blank + 1
        elif at in repeated:
            letter, duplicate = "x", duplicate + 1
        elif text[-1] not in ".!?":
            letter, truncated = letter.upper(), truncated + 1
        letters.append(letter)
    return "".join(letters), (blank, duplicate, truncated)


def order_faults(turns: list[dict], before: dict | None = None) -> tuple[int, int]:
    """Missing turn numbers, and neighbours whose roles do not follow each other; ``before`` is the turn in front."""
    turns = [before, *turns] if before else turns
    numbers = [t["turn"] for t in turns if t["turn"] is not None]
    gaps = sum(max(0, b - a - 1) for a, b in zip(numbers, numbers[1:], strict=False))
    initials = [t["role"][:1] for t in turns]
    return gaps, sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))


def edited(turns: list[dict], edits: str, state: int) -> list[dict]:
    """The turns after the edits; inserted ones have no turn number."""
    result, left = [], iter(turns)
    for edit in edits:
        turn = {"turn": None, "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            turn = turn | {"role": "assistant" if state == USER else "user"}
        state = {"s": 1, "u": 2, "a": 3}[turn["role"][0]]
        result.append(turn)
    return result


def _repeated(turns: list[dict]) -> set[int]:
    first: dict[tuple, int] = {}
    return {at for at, t in enumerate(turns) if first.setdefault((t["role"], t["text"]), at) != at}


def _result(conv_id: int, piece: int | None, turns: list[dict], read: tuple, before: dict | None, start: int, found: tuple) -> tuple:
    gaps, illegal = order_faults(turns, before)
    edits, cost, _ = found
    return conv_id, piece, gaps, *read[1], illegal, cost, edits, edited(turns, edits, start)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(kinds.names, row, strict=True)) for row in rows], kinds)


def _repaired_schema() -> pa.Schema:
    turn = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    numbers = [(name, pa.int64()) for name in ("conv_id", "piece", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.schema([*numbers, ("edits", pa.string()), ("turns", pa.list_(turn))])


def _first_pass(piece_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repair conversations that lie within a batch; pass on pieces of others, without facts or edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, turns = batch.column(0).to_pylist(), batch.select([1, 2, 3]).to_pylist()
            cuts = [k for k in range(len(ids)) if not k or ids[k] != ids[k - 1]]
            rows = []
            for lo, hi in zip(cuts, [*cuts[1:], len(ids)], strict=True):
                if lo and hi < len(ids) and hi - lo <= piece_turns:
                    own = turns[lo:hi]
                    read = examined(own, _repeated(own))
                    rows.append(_result(ids[lo], None, own, read, None, 0, cheapest_edits(read[0])))
                    continue
                for at in range(lo, hi, piece_turns):
                    rows.append((ids[lo], piece, *[None] * 7, turns[at : min(hi, at + piece_turns)]))
                    piece += 1
            if rows:
                yield _batch(rows, _repaired_schema())

    return run


def _costs_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece as letters, with the costs from each state before it to each state after it, and its last turn."""
    numbers = [(name, pa.int64()) for name in ("conv_id", "piece", "last_turn")]
    kinds = pa.schema([*numbers, ("last_role", pa.string()), ("letters", pa.string()), ("across", pa.list_(pa.float64()))])
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            letters = examined(r["turns"], set(r["repeated"] or ()))[0]
            across = [c for to in range(4) for c in costs_before(letters, tuple(0.0 if k == to else math.inf for k in range(4)))]
            numbered = max((t["turn"] for t in r["turns"] if t["turn"] is not None), default=None)
            rows.append((r["conv_id"], r["piece"], numbered, r["turns"][-1]["role"], letters, across))
        if rows:
            yield _batch(rows, kinds)


def _what_follows(rows: pd.DataFrame) -> pd.DataFrame:
    """The least costs after each piece of a conversation, and the turn in front of it."""
    rows = rows.sort_values("piece", ignore_index=True)
    after, costs = [], END
    for across in reversed(rows["across"].tolist()):
        after.append(list(costs))
        costs = tuple(min(across[4 * to + state] + costs[to] for to in range(4)) for state in range(4))
    rows["after"] = after[::-1]
    rows["last"] = rows.index == len(rows) - 1
    rows["before_turn"] = rows["last_turn"].astype("Int64").ffill().shift()
    rows["before_role"] = rows["last_role"].shift()
    return rows[["conv_id", "piece", "letters", "after", "last", "before_turn", "before_role"]]


def _states_reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each piece, the state in which its edits end, for every state in which it may start."""
    for rows in batches:
        found = [[cheapest_edits(x, s, tuple(a), bool(last))[2] for s in range(4)] for x, a, last in zip(rows["letters"], rows["after"], rows["last"], strict=True)]
        yield rows.assign(ends=found)


def _starts(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("piece", ignore_index=True)
    states = [0]
    for ends in rows["ends"].tolist():
        states.append(int(ends[states[-1]]))
    return rows.assign(start=states[:-1]).drop(columns=["ends", "conv_id"])


def _second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair pieces, given what lies before and after each."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            read = examined(r["turns"], set(r["repeated"] or ()))
            found = cheapest_edits(read[0], r["start"], tuple(r["after"]), r["last"])
            before = None if r["before_role"] is None else {"turn": r["before_turn"], "role": r["before_role"]}
            rows.append(_result(r["conv_id"], r["piece"], r["turns"], read, before, r["start"], found))
        if rows:
            yield _batch(rows, _repaired_schema())


def _pieces_repaired(pieces: DataFrame, folder: str) -> DataFrame:
    turns = pieces.select("conv_id", "piece", F.posexplode("turns").alias("at", "turn"))
    # The length of the role keeps role and text apart.
    said = F.concat_ws(":", F.length("turn.role"), "turn.role", "turn.text")
    turns = stored(turns.select("conv_id", "piece", "at", F.md5(said).alias("said")), f"{folder}/said")
    first = turns.groupBy("conv_id", "said").agg(F.min(F.struct("piece", "at")).alias("first"), F.count("*").alias("times"))
    first = stored(first.where("times > 1").select(F.col("conv_id").alias("id"), "said", "first"), f"{folder}/first")
    again = turns.join(first, F.col("conv_id").eqNullSafe(F.col("id")) & (turns["said"] == first["said"])).where(F.struct("piece", "at") > F.col("first"))
    repeated = again.groupBy("piece").agg(F.collect_list("at").alias("repeated"))
    marked = stored(pieces.select("conv_id", "piece", "turns").join(repeated, "piece", "left"), f"{folder}/marked")

    known = "conv_id long, piece long, letters string"
    context = "after array<double>, last boolean, before_turn long, before_role string"
    read = marked.mapInArrow(_costs_across, "conv_id long, piece long, last_turn long, last_role string, letters string, across array<double>")
    followed = stored(read.groupBy("conv_id").applyInPandas(_what_follows, f"{known}, {context}"), f"{folder}/followed")
    reached = followed.mapInPandas(_states_reached, f"{known}, {context}, ends array<int>")
    starts = stored(reached.groupBy("conv_id").applyInPandas(_starts, f"piece long, letters string, {context}, start int"), f"{folder}/starts")
    return marked.join(starts.drop("letters"), "piece").mapInArrow(_second_pass, REPAIRED)


def repaired(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repair the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are taken by number, those without one first; equal numbers go by role, then text.  A turn is blank,
    else a duplicate of an earlier one in role and text, else truncated if it does not end in ``.``, ``!`` or ``?``.
    Blank and duplicate turns are deleted; ``turn_edits`` tells which other edits there are.  Roles count by their
    first letter.  NULL roles and texts read as empty.  Rows without ``conv_id`` form one conversation.

    Returns a row per conversation, or several numbered by ``piece`` for some: gaps (missing turn numbers),
    blank, duplicate, truncated, illegal (neighbours whose roles do not follow each other), cost, edits,
    and the repaired turns.  Numbers add up over pieces.  Other columns are left behind.
    """
    folder = shared_folder(turns.sparkSession, "conversations")
    columns = [F.col(c).cast("long") for c in ("conv_id", "turn")] + [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    # Short keys, since samples of them go to the driver; the last one keeps copies of a row from one task.
    keys = ["conv_id", "turn", "role", "head", "digest", "copy"]
    rows = turns.select(*columns).select("*", F.left("text", F.lit(50)).alias("head"), F.xxhash64("text").alias("digest"), F.monotonically_increasing_id().alias("copy"))
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("head", "digest", "copy")
    first = stored(rows.mapInArrow(_first_pass(piece_turns), REPAIRED), f"{folder}/first-pass")
    return first.where("piece IS NULL").unionByName(_pieces_repaired(first.where("piece IS NOT NULL"), folder))


def conversations(repaired: DataFrame) -> DataFrame:
    """One row per repaired conversation: its facts, all edits as ``audit``, and its turns as one text of ``role:text`` lines."""
    lines = F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"]))
    facts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    rows = repaired.withColumn("lines", lines)

    def in_order(column: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("piece", column))), lambda p: p[column])

    whole = rows.where("piece IS NULL").select("conv_id", *facts, F.col("edits").alias("audit"), F.array_join("lines", "\n").alias("repaired"))
    joined = rows.where("piece IS NOT NULL").groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in facts], F.array_join(in_order("edits"), "").alias("audit"), F.array_join(F.flatten(in_order("lines")), "\n").alias("repaired")
    )
    return whole.unionByName(joined)
