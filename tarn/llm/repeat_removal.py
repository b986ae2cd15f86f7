"""Removal of long passages that repeat across documents, by recompression.

Recompression rewrites a text in rounds: a run of one symbol becomes a new
symbol, then neighbouring pairs do, where a hash puts the left one in the first
and the right one in the second half of the alphabet.  A new symbol is named by
a hash of what it stands for, so all tasks agree on the names and equal
passages get equal symbols, except near their edges.  Each symbol also knows
how far to either side its existence was decided.

Every window of ``width`` words is then known by its highest symbol that was
decided inside the window: equal windows have equal ones, wherever they stand.
Consecutive windows with the same symbol form a stretch.  Stretches are
compared as a whole first; single windows only where stretches with the same
symbol differ, that is, near the edges of a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.words import BASE, WordHashes, mix, slices, window_hashes
from tarn.session import checkpoint_root, scratch_path

#: Rewriting rounds; after ten, a symbol stands for a dozen words or more.
ROUNDS = 10
#: Rounds that also join runs.  Later ones need not: windows inside a long
#: repetition fall back to the symbols of these.
RUNS = 2
#: The inverse of ``BASE`` modulo 2**64, for hashes of stretches of any length.
UNBASE = np.uint64(pow(int(BASE), -1, 2**64))


#: What lies beyond the words given: before and after every window.
BEFORE, AFTER = -1, np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """Symbols of a text after some rounds: names, and the first and last+1
    word that decided each."""

    name: np.ndarray
    left: np.ndarray
    right: np.ndarray


def join_runs(s: Symbols) -> Symbols:
    """Replace each run of a symbol by one that names it and its length.

    Where a run ends, even one of length one, is decided by its neighbours.
    """
    at = np.flatnonzero(np.concatenate([[True], s.name[1:] != s.name[:-1]]))
    end = np.append(at[1:], len(s.name))
    length = (end - at).astype(np.uint64)
    name = np.where(length > 1, mix(s.name[at] * BASE + length), s.name[at])
    return Symbols(name, np.append(BEFORE, s.left)[at], np.append(s.right, AFTER)[end])


def _seen_neighbours(s: Symbols, needs_left: np.ndarray, needs_right: np.ndarray) -> Symbols:
    """Extend what decided a symbol by its neighbours, where it needs them."""
    return Symbols(s.name, np.where(needs_left, np.append(BEFORE, s.left[:-1]), s.left),
                   np.where(needs_right, np.append(s.right[1:], AFTER), s.right))


def join_pairs(s: Symbols, turn: int) -> Symbols:
    """Replace each pair of a first-half and a second-half symbol by one.

    A pair is decided by its own two symbols.  A symbol that stays single also
    needed the neighbour it could have joined: a first-half symbol the one
    after it, a second-half symbol the one before it.
    """
    second = (mix(s.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
    joins = np.append(~second[:-1] & second[1:], False)
    joined = np.concatenate([[False], joins[:-1]])
    keep = ~joined
    name = s.name.copy()
    at = np.flatnonzero(joins)
    name[at] = mix(s.name[at] * BASE + mix(s.name[at + 1]) + np.uint64(turn))
    left, right = s.left.copy(), s.right.copy()
    right[at] = s.right[at + 1]
    single = ~joins & ~joined
    seen = _seen_neighbours(s, single & second, single & ~second)
    left, right = np.where(single, seen.left, left), np.where(single, seen.right, right)
    return Symbols(name[keep], left[keep], right[keep])


def window_symbols(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For the windows of ``width`` words at ``starts``, a hash of the highest
    symbol that was decided inside, the first one of its level.

    Symbols and what decided them follow the order of the text, so the first
    symbol decided at or after a window's start also reaches least far.
    """
    s = Symbols(words, np.arange(len(words)), np.arange(1, len(words) + 1))
    levels = [s]
    for turn in range(ROUNDS):
        s = join_pairs(join_runs(s) if turn < RUNS else s, turn)
        levels.append(s)
    found, missing = np.empty(len(starts), np.uint64), np.arange(len(starts))
    for level in range(ROUNDS, -1, -1):
        s = levels[level]
        first = np.concatenate([[0], np.cumsum(np.bincount(s.left + 1, minlength=len(words) + 1))])
        at = np.minimum(first[starts[missing] + 1], len(s.name) - 1)
        begin = starts[missing]
        inside = (s.left[at] >= begin) & (s.right[at] <= begin + width)
        found[missing[inside]] = mix(s.name[at[inside]] + np.uint64(level))
        missing = missing[~inside]
    return found


class Stretches(NamedTuple):
    """Runs of windows with one symbol: text, first window, number of windows,
    symbol and a hash of all their words."""

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    symbol: np.ndarray
    content: np.ndarray


def stretches(texts: list[np.ndarray], width: int) -> Stretches:
    """The stretches of several texts, given as word hashes.

    The texts are rewritten as one, with a stop between them.  What a stop
    decided is decided outside of every window, so texts do not affect each
    other.
    """
    stop = np.array([1], np.uint64)
    words = np.concatenate([stop, *[x for t in texts for x in (t, stop)]])
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    windows = np.maximum(sizes - width + 1, 0)
    of = np.repeat(np.arange(len(texts)), windows)
    starts = np.arange(windows.sum()) + np.repeat(begins - np.cumsum(windows) + windows, windows)
    symbols = window_symbols(words, starts, width)
    first = np.flatnonzero(np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (of[1:] != of[:-1])])[:len(symbols)])
    count = np.diff(np.append(first, len(symbols)))
    # Sums of words times falling powers give the hash of any stretch of words.
    falling, rising = (np.cumprod(np.full(len(words) + 1, x)) for x in (UNBASE, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * falling[:-1])])
    begin, end = starts[first], starts[first] + count + width - 1
    content = mix((sums[end] - sums[begin]) * rising[begin] + mix((end - begin).astype(np.uint64)))
    return Stretches(of[first], begin - begins[of[first]], count, symbols[first], content)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, start, count``: windows that also start in a document with a
    smaller id, as runs of consecutive ones.  ``docs`` has ``doc_id, text``."""
    spark = docs.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            ids = batch.column(0).to_numpy()
            s = stretches([hashes.of((t or b"").split()) for t in batch.column(1).to_pylist()], width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[s.text]), pa.array(s.start.astype(np.int32)), pa.array(s.count.astype(np.int32)),
                 _signed(s.symbol), _signed(s.content)], names=["doc_id", "start", "count", "symbol", "content"])

    path = scratch_path(spark, "stretches")
    docs.mapInArrow(find, "doc_id bigint, start int, count int, symbol bigint, content bigint").write.parquet(path)
    found = spark.read.parquet(path)

    # Symbols of one document only cannot repeat elsewhere.
    common = (found.groupBy("symbol").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                          F.min("content").alias("c"), F.max("content").alias("d"))
              .where("a < b").select("symbol", (F.col("c") != F.col("d")).alias("differ")))
    shared = found.join(common, "symbol")
    path = scratch_path(spark, "owners")
    (shared.groupBy("content").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
                                   F.max("differ").alias("differ"))
     .where("differ or owner < last").drop("last").write.parquet(path))
    owned = shared.drop("differ").join(spark.read.parquet(path), "content")
    path = scratch_path(spark, "shared")
    owned.select("doc_id", "start", "count", "owner", "differ").write.parquet(path)
    owned = spark.read.parquet(path)
    whole = owned.where("owner < doc_id").select("doc_id", "start", "count")

    # Elsewhere, the first document with a stretch compares its single windows.
    open_runs = (owned.where("differ and owner = doc_id").groupBy("doc_id")
                 .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            for row in batch.to_pylist():
                windows = window_hashes(hashes.of(row["text"].split()), width)
                starts, counts = np.array(row["starts"], np.int64), np.array(row["counts"], np.int64)
                at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["doc_id"], np.int64)), pa.array(at.astype(np.int32)),
                     _signed(windows[at])], names=["doc_id", "start", "window"])

    path = scratch_path(spark, "windows")
    (docs.join(open_runs, "doc_id").select("doc_id", "text", "starts", "counts")
     .mapInArrow(expand, "doc_id bigint, start int, window bigint").write.parquet(path))
    windows = spark.read.parquet(path)
    firsts = (windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
              .where("owner < last").drop("last"))
    single = (windows.join(firsts, "window").where("owner < doc_id")
              .select("doc_id", "start", F.lit(1).alias("count")))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 50) -> DataFrame:
    """Every document without the words of passages that an earlier one has.

    A word goes if it lies in a window of ``width`` words whose sequence also
    starts in a document with a smaller key; windows are judged on the input.
    Returns ``key``, ``n_words``, ``n_removed`` and ``text``, the kept words
    joined by single spaces.  Words are runs without ASCII white space.  A null
    text has no words.  Keys must be unique and not null.

    Windows are compared by 64-bit hashes of their words.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    spans = (repeated_spans(source, width).groupBy("doc_id")
             .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            rows = []
            for doc, content, starts, counts in zip(*(c.to_pylist() for c in batch.columns)):
                words = (content or b"").split()
                kept = words
                if starts:
                    begin = np.array(starts)
                    edge = np.bincount(begin, minlength=len(words) + 1) - np.bincount(
                        begin + np.array(counts) + width - 1, minlength=len(words) + 1)
                    kept = [w for w, inside in zip(words, np.cumsum(edge).tolist()) if not inside]
                rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_words", "n_removed", "text"])

    cleaned = source.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        cut, "doc_id bigint, n_words bigint, n_removed bigint, text binary")
    return cleaned.select(F.col("doc_id").alias(key), "n_words", "n_removed", F.col("text").cast("string").alias("text"))

