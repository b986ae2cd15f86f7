"""Packing token pieces into sequences of fixed length with little waste.

Best-fit packing only needs to know how many pieces of each length exist, and
there are at most ``capacity`` lengths.  So the plan is made once from that
small table, whatever the size of the corpus, and a distributed job then looks
up the place of each piece by its length and its rank among equal lengths.

The plan first applies the dominance rule of Martello and Toth: where one small
set of pieces in a sequence is provably at least as good as any other way to
fill it, that set is fixed for good and the instance shrinks.  The remainder is
packed best-fit, largest pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.words import slices, text_tokenizer
from tarn.session import scratch_path

PIECE_SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,"
                " part int, place bigint")


class Placement(NamedTuple):
    """Pieces of one length with ranks ``rank`` to ``rank + count - 1``: each
    sequence from ``sequence`` on takes ``each`` of them in a row, from
    ``offset`` on."""

    length: int
    rank: int
    count: int
    sequence: int
    each: int
    offset: int


class _Plan:
    """Counts what is left of each length and notes where pieces went."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self.lengths = sorted(k for k, n in counts.items() if n)
        self.rank: dict[int, int] = defaultdict(int)
        self.sequences = 0
        self.placements: list[Placement] = []

    def take(self, length: int, count: int, sequence: int, each: int, offset: int) -> None:
        self.placements.append(Placement(length, self.rank[length], count, sequence, each, offset))
        self.rank[length] += count
        self.left[length] -= count
        if not self.left[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def largest(self, room: int, without: int | None = None) -> int | None:
        """The largest length that fits in ``room``; of ``without``, one piece
        is taken already."""
        at = bisect_left(self.lengths, room + 1) - 1
        while at >= 0:
            if self.lengths[at] != without or self.left[without] > 1:
                return self.lengths[at]
            at -= 1
        return None


def _dominating_set(plan: _Plan, top: int, capacity: int) -> tuple[int, ...] | None:
    """The pieces to add to a piece of length ``top`` if they dominate every
    other choice, or None if no small set does.

    * Nothing fits: it stays alone.
    * A single piece fills the sequence exactly, or no two pieces fit: the
      largest that fits dominates.
    * No three pieces fit: the largest single piece still dominates if it is at
      least as long as the best pair, since the pair could take its place.
    """
    room = capacity - top
    best = plan.largest(room, top)
    if best is None:
        return ()
    if best == room:
        return (best,)
    smallest = [x for x in plan.lengths[:4] for _ in range(min(3, plan.left[x] - (x == top)))][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > room:
        return (best,)
    if len(smallest) < 3 or sum(smallest) > room:
        pair = 0
        for a in plan.lengths:
            if 2 * a > room:
                break
            b = plan.largest(room - a, top)
            if b is not None and b >= a and (b != a or plan.left[a] > 1 + (a == top)):
                pair = max(pair, a + b)
        if best >= pair:
            return (best,)
    return None


def plan_packing(counts: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of
    sequences.

    Equal sequences are planned together, so the plan's size depends on the
    number of lengths alone: one more pass through a length at least halves
    the room of the sequences it fills, which bounds the placements by about
    ``2 * capacity * log2(capacity)``.
    """
    plan = _Plan(counts)
    open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    rooms: list[int] = []

    def leave(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not open_by_room[room]:
                insort(rooms, room)
            open_by_room[room].append((sequence, count))

    # Reduction: fix dominating sets, largest pieces first.
    kept: list[tuple[int, int]] = []
    for top in reversed(list(plan.lengths)):
        while plan.left[top]:
            added = _dominating_set(plan, top, capacity)
            if added is None:
                break
            times = plan.left[top]
            if added:
                times = times // 2 if added[0] == top else min(times, plan.left[added[0]])
            first = plan.sequences
            plan.sequences += times
            plan.take(top, times, first, 1, 0)
            for other in added:
                plan.take(other, times, first, 1, top)
        if plan.left[top]:
            kept.append((top, plan.left[top]))

    # Best fit for the remainder: the fullest open sequence that has the room.
    for length in reversed(list(plan.lengths)):
        while left := plan.left[length]:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                times = max(1, left // each)
                leave(capacity, plan.sequences, times)
                plan.sequences += times
                continue
            room = rooms[at]
            sequence, count = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            each = min(room // length, left)
            times = min(count, left // each)
            plan.take(length, times * each, sequence, each, capacity - room)
            leave(room, sequence + times, count - times)
            leave(room - each * length, sequence, times)
    return plan.placements, plan.sequences


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenised documents cut into pieces of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are cut.  ``part`` and ``place``
    number the pieces of each length within the task that made them.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = text_tokenizer(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            ids, ends = tokenizer.encode(batch.column(1), end_id)
            raw, rows, begin = memoryview(ids.astype("<u4").tobytes()), [], 0
            for doc, end in zip(batch.column(0).to_pylist(), ends.tolist()):
                for piece, at in enumerate(range(begin, end, capacity)):
                    stop = min(at + capacity, end)
                    rows.append((doc, piece, at - begin, stop - at, zlib.crc32(raw[4 * at:4 * stop]), part,
                                 int(seen[stop - at])))
                    seen[stop - at] += 1
                begin = end
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"])

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text")).mapInArrow(
        cut, PIECE_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 4096,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` ids.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  ``vocabulary`` is a tokenizers file that splits at
    white space, and ``end_id`` closes each document.  A null text counts as
    empty and gives a piece of one id; null and repeated keys are packed like
    any others.

    The pieces' sizes are written once to the shared scratch folder, so ranks
    are stable if a task runs again.  The driver sees one count per length and
    sends back the plan, both bounded by ``capacity``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    token_pieces(docs, vocabulary, end_id, capacity, key, text).write.parquet(path)
    pieces = spark.read.parquet(path)

    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placements, _ = plan_packing(counts, capacity)
    table = np.array(sorted(placements), np.int64).reshape(-1, len(Placement._fields))
    plan = spark.sparkContext.broadcast(table)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = pieces.join(by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                         ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks = plan.value[:, 0], plan.value[:, 1]
        bits = 1 + int(max(1, (ranks + plan.value[:, 2]).max())).bit_length() if len(ranks) else 1
        starts = (lengths << bits) + ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            found = plan.value[np.searchsorted(starts, (length << bits) + rank, side="right") - 1]
            step = rank - found[:, 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
                + [pa.array(found[:, 3] + step // found[:, 4]), pa.array(found[:, 5] + step % found[:, 4] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
