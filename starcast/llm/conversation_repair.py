"""Repairing the role structure of conversations by weighted interval parsing.

A well-formed conversation is empty, or pairs of user and assistant turns with at
most one system turn before them.  Its grammar in Chomsky normal form has a symbol
``p>q`` for every two states of that pattern: the turns of a span lead from state p
to state q.  The rules are ``p>q -> p>r r>q``; a single turn gives a symbol by one
edit: keep it, change its role, or delete it.  Missing turns are inserted at a cost,
which closes every cell under insertion.

A cell holds the cheapest way as (cost, audit), the audit being the edits' initials; of
equally cheap ones the least audit stays.  Cells are combined bottom-up by the length of
their spans.  As both costs and audits only add up, every way to cut a span gives
the same cell, so one cut is enough and n turns take n steps.

Spans of up to ``BLOCK`` turns are parsed wherever they lie; then each conversation's
spans are put together.  The repaired turns are joined to the texts by their places, so
texts never gather in one task.

Defined results: a null role or text counts as empty; rows without a conv_id are left out.  Repeated rows of a turn stand
next to each other, and all but the first count as duplicates.  Rows of the same turn are ordered
by role and text.  Empty tables give empty ones; other columns of the table are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.llm.storage import job_dir, stored
from starcast.llm.turns import ordered_turns, turn_places

BLANKS = "\x20\t\n\x0b\x0c\r"
#: Turns of a conversation that are parsed in one piece at first.
BLOCK = 1000
RE_ROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn of a role leads from and to.
STEPS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}

#: The symbols of a span, each with its cheapest (cost, audit).
Cells = tuple[tuple[tuple[int, int], tuple[int, str]], ...]


def least(found: list[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: dict[tuple[int, int], tuple[int, str]] = {}
    for symbol, way in found:
        if symbol not in cells or way < cells[symbol]:
            cells[symbol] = way
    return tuple(cells.items())


def combined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans together."""
    return least([((p, q), (cost + more, audit + rest)) for (p, r), (cost, audit) in left
                  for (start, q), (more, rest) in right if start == r])


remembered = lru_cache(maxsize=50_000)(combined)


def inserted() -> Cells:
    """The cells of a span without turns: what insertions alone can do."""
    nothing = [((p, p), (0, "")) for p in range(4)]
    one = [(step, (INSERT, "I")) for role in "ua" for step in STEPS[role]]
    return least(nothing + one + list(combined(tuple(one), tuple(one))))


@lru_cache(maxsize=None)
def turn_cells(role: str, must_go: bool, cut_off: bool) -> Cells:
    """The cells of one turn, by its role's initial and its fault."""
    edits = [((p, p), (DELETE, "D")) for p in range(4)]
    if not must_go:
        edits += [(step, (cut_off * CUT_OFF, "K")) for step in STEPS.get(role, [])]
        edits += [(step, (RE_ROLE + cut_off * CUT_OFF, "R")) for new in "ua" for step in STEPS[new]]
    return combined(combined(inserted(), least(edits)), inserted())


def parsed(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans together, bottom-up by length."""
    while len(spans) > 1:
        join = remembered if len(spans[0][0][1][1]) <= 8 else combined
        odd = spans[-1:] if len(spans) % 2 else []
        spans = [join(a, b) for a, b in zip(spans[::2], spans[1::2])] + odd
    return spans[0]


def cheapest(cells: Cells) -> tuple[int, str]:
    """The cost and audit of a whole conversation."""
    return min(way for symbol, way in cells if symbol in ((START, START), (START, ASSISTANT)))


def repaired_places(audit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each turn left by an audit: its old place or 0 if new, its new place, the edit, and whether it is a user's turn."""
    edits = np.frombuffer(audit.encode(), np.uint8)
    old = np.where(edits == ord("I"), 0, np.cumsum(edits != ord("I")))
    left = edits != ord("D")
    new = np.arange(1, left.sum() + 1)
    # Turns after the system turn come in pairs, so an odd number of turns begins with it.
    return old[left], new, edits[left], (new + len(new)) % 2 == 1


def by_group(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """The rows of sorted batches by their first columns."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    return groupby(rows, key=lambda row: row[:n_keys])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def mapped(rows: DataFrame, keys: list[str], order: str, make: Callable[[tuple, Iterator[tuple]], tuple],
           added: str, arrow: list[pa.Field]) -> DataFrame:
    """One row for each group of sorted rows, made by ``make``."""
    schema = StructType([*[rows.schema[k] for k in keys], *StructType.fromDDL(added).fields])
    others = [c for c in rows.columns if c not in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = pa.schema([*[first.schema.field(k) for k in keys], *arrow])
        chain = (b for some in ([first], batches) for b in some)
        yield from in_batches(((*key, *make(key, group)) for key, group in by_group(chain, len(keys))), kinds)

    return (rows.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, *others).mapInArrow(run, schema))


CELLS = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))


def _parse_block(key: tuple, rows: Iterator[tuple]) -> tuple:
    spans = [turn_cells(role if role in STEPS else "", must_go, cut_off) for *_, role, must_go, cut_off in rows]
    return ([(p, q, cost, audit) for (p, q), (cost, audit) in parsed(spans)],)


def _parse_blocks(key: tuple, rows: Iterator[tuple]) -> tuple:
    return cheapest(parsed([tuple(((c["p"], c["q"]), (c["cost"], c["audit"])) for c in row[-1]) for row in rows]))


def faults(turns: DataFrame) -> DataFrame:
    """Ordered turns with their first fault: blank, duplicate, truncated or none (null)."""
    end = F.rtrim("text", F.lit(BLANKS))
    same = ["conv_id", "role", "digest"]
    known = turns.withColumns({"end": F.substring(end, -1, 1), "digest": F.md5("text")}).drop("text")
    first = known.groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    fault = (F.when(F.col("end") == "", "blank").when(F.col("row") > F.col("first"), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return known.join(first.drop("copies"), same, "left").select("conv_id", "turn", "role", "row", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the repaired turns.

    ``turns`` has conv_id, turn, role and text.  The report has ``gaps`` (turns
    missing in the numbering), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns
    and of ``illegal`` neighbours, and the ``cost`` and ``audit`` of the repair.  The repaired turns
    have conv_id, place, role, text and edit (K, R or I).
    """
    folder = job_dir(turns.sparkSession, "conversations")
    turns = ordered_turns(turns.filter("conv_id is not null").withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")}), folder)
    places = turn_places(turns, folder)
    known = stored(faults(turns).join(places, ["conv_id", "row"]), f"{folder}/faults")

    initial = F.substring("role", 1, 1)
    block = F.floor((F.col("place") - 1) / BLOCK)
    rows = known.select("conv_id", block.alias("block"), "place", initial.alias("initial"),
                        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("must_go"),
                        F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("cut_off"))
    spans = mapped(rows, ["conv_id", "block"], "place", _parse_block,
                   "cells array<struct<p int, q int, cost bigint, audit string>>", [pa.field("cells", CELLS)])
    audits = stored(mapped(spans, ["conv_id"], "block", _parse_blocks, "cost bigint, audit string",
                           [pa.field("cost", pa.int64()), pa.field("audit", pa.string())]), f"{folder}/audits")
    return _report(known, initial, audits), _repaired(turns, places, audits)


def _report(known: DataFrame, initial: Column, audits: DataFrame) -> DataFrame:
    after = known.select("conv_id", (F.col("place") + 1).alias("place"), initial.alias("before"))
    legal = F.concat("before", initial).isin("su", "ua", "au")
    illegal = (known.join(after, ["conv_id", "place"]).filter(~legal).groupBy("conv_id").agg(F.count("*").alias("illegal")))
    turns = known.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counts = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    return (counts.join(illegal, "conv_id", "left").fillna(0, ["illegal"]).join(audits, "conv_id"))


def _repaired(turns: DataFrame, places: DataFrame, audits: DataFrame) -> DataFrame:
    key = audits.schema["conv_id"]
    schema = StructType([key, *StructType.fromDDL("old bigint, place bigint, edit string, by_user boolean").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, audit in zip(batch["conv_id"], batch["audit"].to_pylist()):
                old, new, edits, by_user = repaired_places(audit)
                for at in range(0, len(new), 100_000):
                    part = slice(at, at + 100_000)
                    yield pa.record_batch(
                        [pa.repeat(conv, len(new[part])), pa.array(old[part], pa.int64()), pa.array(new[part], pa.int64()),
                         pa.array([chr(e) for e in edits[part].tolist()], pa.string()), pa.array(by_user[part])],
                        names=schema.names)

    left = audits.select("conv_id", "audit").mapInArrow(run, schema)
    rows = places.withColumnRenamed("place", "old")
    texts = turns.select("row", F.col("role").alias("old_role"), "text")
    role = F.when(F.col("edit") == "K", F.col("old_role")).otherwise(F.when(F.col("by_user"), "user").otherwise("assistant"))
    return (left.join(rows, ["conv_id", "old"], "left").join(texts, "row", "left")
            .select("conv_id", "place", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit"))
