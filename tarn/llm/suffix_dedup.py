"""Removal of every long string that occurs twice, by suffix arrays.

Sorted suffixes put equal strings next to each other, so a string of ``width``
bytes occurs twice if its suffix shares that many bytes with a neighbour.  Only
strings that may be equal need to be sorted together.  Each window of ``width``
bytes is known by the smallest hash of the short strings within it, its anchor,
which depends on the window alone.  Consecutive windows with one anchor form a
stretch.  An anchor found once cannot repeat, and equal stretches repeat as a
whole.  What is left are different stretches with one anchor, such as those
around an edit.

They form a collection of many short texts, whose suffixes are sorted column by
column: every round puts the next symbol of each text, from its end, before
the suffix inserted last, and so inserts one suffix per text.  Where it belongs
follows from the Burrows-Wheeler transform so far, and the common prefixes
with its neighbours from those of their tails.  A round reads and writes these
arrays from front to back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.words import BASE, mix, slices, window_hashes
from tarn.session import checkpoint_root, scratch_path

#: Bytes whose hashes compete for a window's anchor, as a share of the window.
ANCHOR = 1 / 3
#: Most windows in a stretch; longer ones, in repetitive text, are cut.
LONGEST = 256
#: Bytes of text that are sorted together; one anchor's stretches stay together.
COLLECTION = 1 << 17
#: An anchor with more different stretches than this, as next to a passage that
#: a large share of all texts holds, has its single windows compared by hash, so
#: that many tasks share the work.
CROWDED = 10_000

_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling and rising powers of the hash base."""
    return np.cumprod(np.full(size, _UNBASE)), np.cumprod(np.full(size, BASE))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:size - width], values[width - size:]) if size < width else values


def stretches(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, ...]:
    """The stretches of several texts: text, first window, number of windows,
    anchor, a hash of the bytes, and whether the anchor recurs within.

    Two windows of one stretch can only be equal if its anchor recurs.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    symbols = _SYMBOLS[np.frombuffer(b"".join(texts), np.uint8)]
    part = max(1, int(width * ANCHOR))
    if len(symbols) < width:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    parts = window_hashes(symbols, part)
    anchor = sliding_minimum(parts, width - part + 1)
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
    inside = np.arange(width, len(anchor) + width) <= ends[of]
    same = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (of[1:] == of[:-1]) & (inside[1:] == inside[:-1])])
    recurs = np.cumsum(same & (parts[width - part:] == anchor))
    begin = np.flatnonzero(~same)
    count = np.diff(np.append(begin, len(anchor)))
    begin, count = begin[inside[begin]], count[inside[begin]]
    # Cut long stretches.
    pieces = -(-count // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, count = np.repeat(begin, pieces) + LONGEST * nth, np.minimum(np.repeat(count, pieces) - LONGEST * nth, LONGEST)
    # Sums of symbols times falling powers give the hash of any stretch.
    falling, rising = _powers(1 << len(symbols).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * falling[:len(symbols)])])
    end = begin + count + width - 1
    content = mix((sums[end] - sums[begin]) * rising[begin] + mix(count.astype(np.uint64)))
    return of[begin], begin - (ends - sizes)[of[begin]], count, anchor[begin], content, recurs[begin + count - 1] > recurs[begin]


def symbol_codes(data: np.ndarray, size: int) -> np.ndarray:
    """Numbers in byte order for the symbol of ``size`` bytes at each position."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :size] = np.lib.stride_tricks.sliding_window_view(padded, size)[:len(data)]
    values, codes = np.unique(wide.view(">u8").ravel().astype(np.uint64), return_inverse=True)
    return codes.astype(np.min_scalar_type(len(values)))


def repeated_suffixes(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """For each text, whether the ``width`` bytes from each position on occur
    anywhere else in the collection.

    A symbol is as many bytes, up to eight, as divide the width.  Each text
    enters once for every position within a symbol, so strings may start anywhere.
    """
    step = max(k for k in range(1, 9) if width % k == 0)
    enough = width // step  # symbols in a window
    bytes_of = np.array([len(t) for t in texts], np.int64)
    begin = (np.cumsum(bytes_of) - bytes_of)[:, None] + np.arange(step)
    sizes = np.maximum((bytes_of[:, None] - np.arange(step)) // step, 0).ravel()
    begin, m = begin.ravel(), len(sizes)
    last = begin + step * (sizes - 1)
    data = symbol_codes(np.frombuffer(b"".join(texts), np.uint8), step)
    start = data.max(initial=0) + 1  # stands before the first symbol of a text
    kind = np.min_scalar_type(start)
    # At first the sorted suffixes are the empty ones, one for each text.
    at, active = np.arange(m), np.flatnonzero(sizes > 0)
    before = np.full(m, start, kind)
    before[active] = data[last[active]]
    # Symbols shared with the suffix in front of each, and a stop.
    common = np.zeros(m + 1, np.min_scalar_type(enough))
    for done in range(1, int(sizes.max(initial=0)) + 1):
        # Sorting the symbols before all suffixes sorts the suffixes with them.
        order = np.argsort(before, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        active = active[np.argsort(at[active])]
        tail = at[active]
        place, symbol = rank[tail], before[tail]
        # One more than the tails share, with both neighbours.
        shared = []
        for side in (-1, 1):
            other = order[np.clip(place + side, 0, len(order) - 1)]
            joint = (before[other] == symbol) & (other != tail)
            ends = np.sort([tail[joint], other[joint]], axis=0) + 1
            found = np.zeros(len(tail), common.dtype)
            if joint.any():
                first = np.argsort(ends[0], kind="stable")
                least = np.minimum.reduceat(common, ends[:, first].T.ravel())[::2]
                found[np.flatnonzero(joint)[first]] = np.minimum(least, enough - 1) + 1
            shared.append(found)
        place = place + m
        old = np.ones(len(before) + len(place), bool)
        old[place] = False
        more = sizes[active] > done
        was, before = before, np.empty(len(old), kind)
        before[old] = was
        before[place] = np.where(more, data[last[active] - np.where(more, done, 0) * step], start)
        was, common = common, np.zeros(len(old) + 1, common.dtype)
        common[:-1][old] = was[:-1]
        common[place + 1] = shared[1]
        common[place] = shared[0]
        common[-1] = 0
        # Finished texts move back by the suffixes put in front of them.
        idle = sizes < done
        if idle.any():
            at[idle] = np.flatnonzero(old)[at[idle]]
        at[active] = place
        active = active[more]
    repeats = (common[:-1] >= enough) | (common[1:] >= enough)
    # From each whole text, step from suffix to tail to find where all belong.
    order, found = np.argsort(before, kind="stable"), np.zeros(len(data), bool)
    left = np.flatnonzero(sizes > 0)
    for k in range(int(sizes.max(initial=0))):
        found[begin[left] + step * k] = repeats[at[left]]
        at[left] = order[at[left] - m]
        left = left[sizes[left] > k + 1]
    return np.split(found, np.cumsum(bytes_of)[:-1]) if len(texts) else []


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - edges[::2]


def _batch(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def _signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, start, count``: runs of windows whose bytes also start anywhere
    else.  ``docs`` has ``doc_id`` and ``text``, in binary."""
    spark = docs.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(x, 1, 1 << 20) for x in batches):
            of, start, count, anchor, content, recurs = stretches([t or b"" for t in batch.column(1).to_pylist()], width)
            yield _batch("doc_id start count anchor content recurs", batch.column(0).take(pa.array(of)), start.astype(np.int32),
                         count.astype(np.int32), _signed(anchor), _signed(content), recurs)

    path = scratch_path(spark, "stretches")
    docs.mapInArrow(find, "doc_id bigint, start int, count int, anchor bigint, content bigint, recurs boolean").write.parquet(path)
    found = spark.read.parquet(path)

    # One row for each different stretch, however many copies there are.
    kinds = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start"),
        F.min("count").alias("count"), F.max("recurs").alias("recurs"))
    path = scratch_path(spark, "stretch-kinds")
    kinds.write.parquet(path)
    kinds = spark.read.parquet(path)
    groups = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest"), F.max("recurs").alias("any"))
              .where("fewest = 1 AND (kinds > 1 OR any)").select("anchor", "kinds"))
    whole = found.join(kinds.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")

    # A copied stretch enters as its first copy, for others to be compared with.
    first = found.join(kinds.where("copies > 1").join(groups, "anchor").select("anchor", "content", "kinds"), ["anchor", "content"])
    copied = (first.groupBy("anchor", "content", "kinds").agg(F.min(F.struct("doc_id", "start", "count")).alias("x"))
              .select("anchor", "kinds", "x.*", F.lit(False).alias("single")))
    single = (kinds.where("copies = 1").join(groups, "anchor")
              .select("anchor", "kinds", "doc_id", "start", "count", F.lit(True).alias("single")))
    wanted = (single.unionByName(copied).groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "start", "count", "single", (F.col("kinds") > CROWDED).alias("crowded"))).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            rows = [(doc, x, text[x["start"]:x["start"] + x["count"] + width - 1])
                    for doc, text, wanted in zip(*(c.to_pylist() for c in batch.columns)) for x in wanted]
            crowded = [r for r in rows if r[1]["crowded"]]
            for doc, x, part in crowded:
                windows = window_hashes(_SYMBOLS[np.frombuffer(part, np.uint8)], width)
                yield _batch("anchor doc_id start single text", _signed(windows), np.full(len(windows), doc),
                             np.arange(x["start"], x["start"] + len(windows), dtype=np.int32), np.full(len(windows), x["single"]),
                             pa.nulls(len(windows), pa.binary()))
            rest = [r for r in rows if not r[1]["crowded"]]
            yield _batch("anchor doc_id start single text", pa.array([x["anchor"] for _, x, _ in rest], pa.int64()),
                         pa.array([doc for doc, _, _ in rest], pa.int64()), pa.array([x["start"] for _, x, _ in rest], pa.int32()),
                         pa.array([x["single"] for _, x, _ in rest], pa.bool_()), pa.array([part for *_, part in rest], pa.binary()))

    path = scratch_path(spark, "open-stretches")
    (docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")
     .mapInArrow(cut, "anchor bigint, doc_id bigint, start int, single boolean, text binary").write.parquet(path))
    parts = spark.read.parquet(path)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in collections(batches):
            docs, starts, single, texts = rows
            out = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc, start, one, repeats in zip(docs, starts, single, repeated_suffixes(texts, width)):
                if one and repeats.any():
                    at, count = _runs(repeats)
                    for column, values in zip(out, (np.full(len(at), doc), at + start, count)):
                        column.append(values)
            yield _batch("doc_id start count", np.concatenate(out[0]), np.concatenate(out[1]).astype(np.int32),
                         np.concatenate(out[2]).astype(np.int32))

    sorted_parts = parts.where("text is not null").repartition("anchor").sortWithinPartitions("anchor")
    partly = sorted_parts.select("anchor", "doc_id", "start", "single", "text").mapInArrow(compare, "doc_id bigint, start int, count int")
    windows = parts.where("text is null")
    often = windows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    crowded = windows.where("single").join(often, "anchor", "left_semi").select("doc_id", "start", F.lit(1).alias("count"))
    return whole.select("doc_id", "start", "count").unionByName(partly).unionByName(crowded)


def collections(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, ...]]:
    """Rows of ``anchor, doc_id, start, single, text``, sorted by anchor, as
    collections of about COLLECTION bytes that hold whole anchors."""
    rows, size, last = [], 0, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= COLLECTION and row[0] != last:
                yield tuple(map(list, list(zip(*rows))[1:]))
                rows, size = [], 0
            rows.append(row)
            size, last = size + len(row[4]), row[0]
    if rows:
        yield tuple(map(list, list(zip(*rows))[1:]))


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """Every document without the bytes of strings that occur more than once.

    A byte goes if it lies in a string of ``width`` bytes that also starts anywhere else, be it in the same document; so all copies go, the
    first one too.  Strings are judged on the input and never cross documents.
    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``text``, the remaining UTF-8 bytes, where a character may have been cut.
    A null text is an empty one.  Keys must be unique and not null.

    Stretches are compared by two 64-bit hashes, those around an edit byte by byte.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    spans = (repeated_windows(source, width).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            rows = []
            for doc, content, starts, counts in zip(*(c.to_pylist() for c in batch.columns)):
                content = content or b""
                removed, runs, kept = 0, 0, content
                if starts:
                    begin = np.array(starts)
                    edge = np.bincount(begin, minlength=len(content) + 1) - np.bincount(
                        begin + np.array(counts) + width - 1, minlength=len(content) + 1)
                    gone = np.cumsum(edge[:-1]) > 0
                    removed, runs = int(gone.sum()), len(_runs(gone)[0])
                    kept = np.frombuffer(content, np.uint8)[~gone].tobytes()
                rows.append((doc, len(content), removed, runs, kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "text"])

    cleaned = source.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, text binary")
    return cleaned.select(F.col("doc_id").alias(key), "n_bytes", "n_removed", "n_spans", "text")
