"""Token ids in compact files: whole texts, encoded once and read back exactly.

The ids are packed with a Simple-8b code.  A 64-bit word spends 4 bits on a
selector and 60 on as many ids as fit at one width; the last selector is an
escape that holds a single id of up to 60 bits.  One file row holds the words
of a run of documents with its own offsets, so rows decode independently and
each selector's ids in one array operation.

The rows are stored as Parquet: Spark's commit protocol then keeps half-written
or repeated task output away from readers, on any file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarn.llm.words import slices, text_tokenizer

#: Ids in one 64-bit word and bits for each, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Selector of a word with one id over all 60 bits.
ESCAPE = len(COUNTS) - 1
#: Ids after which a row of the file is closed at the next document's end.
ROW_IDS = 1 << 16

#: ``begin`` counts the ids of the shard before the row.
FILE_SCHEMA = "shard int, begin bigint, doc_ids array<bigint>, n_tokens array<bigint>, words binary"


def pack_ids(ids: np.ndarray) -> bytes:
    """Simple-8b words of ids below 2**60, little-endian.

    Each word takes the longest run of ids that fits; the run lengths are
    found for all positions at once, and a short walk then picks the words.
    The last word may be filled up with zeros, so readers need the count.
    """
    if not len(ids):
        return b""
    n = len(ids)
    if int(ids.max()) >> 60:
        raise ValueError("ids must be below 2**60")
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(int(COUNTS[0]), np.uint64)])
    choice = np.full(len(padded), ESCAPE, np.int8)
    for s in range(ESCAPE - 1, -1, -1):
        # Positions followed by enough ids of this width, doubling the run.
        fits, run = padded < np.uint64(1 << int(WIDTHS[s])), 1
        while run < COUNTS[s]:
            more = min(run, int(COUNTS[s]) - run)
            fits, run = fits[:-more] & fits[more:], run + more
        np.copyto(choice[:len(fits)], s, where=fits)
    steps, at, starts = COUNTS[choice].astype(np.uint8).tobytes(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts)
    selectors = choice[first]
    out = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        mine = selectors == s
        lanes = padded[first[mine][:, None] + np.arange(COUNTS[s])]
        out[mine] |= np.bitwise_or.reduce(lanes << (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64), axis=1)
    return out.astype("<u8").tobytes()


def unpack_ids(words: bytes, count: int) -> np.ndarray:
    """The first ``count`` ids of Simple-8b words."""
    packed = np.frombuffer(words, "<u8").astype(np.uint64)
    selectors = (packed >> np.uint64(60)).astype(np.int64)
    sizes = COUNTS[selectors]
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint64)
    for s in np.unique(selectors):
        mine = selectors == s
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        out[starts[mine][:, None] + np.arange(COUNTS[s])] = (packed[mine][:, None] >> shifts) & mask
    return out[:count]


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write the ids to a new folder, in ``key`` order.

    ``vocabulary`` is a file of the tokenizers library that splits at white
    space (see ``TextTokenizer``); ``end_id`` closes each document.  The text
    moves once, in a range partitioning on the key, and each shard is one
    sorted range of keys.  A null text is written as an empty one and a null
    key comes first; repeated keys are all written.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, begin = text_tokenizer(vocabulary), TaskContext.get().partitionId(), 0
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            ids, ends = tokenizer.encode(batch.column(1), end_id)
            sizes, keys = np.diff(ends, prepend=0), batch.column(0)
            row_of = (ends - sizes) // ROW_IDS
            cuts = [0, *(np.flatnonzero(np.diff(row_of)) + 1), len(ends)] if len(ends) else []
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                rows.append((shard, begin, keys[a:b].to_pylist(), sizes[a:b].tolist(),
                             pack_ids(ids[ends[a] - sizes[a]:ends[b - 1]])))
                begin += int(sizes[a:b].sum())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                    names=["shard", "begin", "doc_ids", "n_tokens", "words"])

    (docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("binary").alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def placed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``, the ids of all documents before them.

    Rows know their place in their shard, so only the shards' sizes are added
    up.  That table has one short row for each task that wrote, which bounds
    the broadcast; the coded ids stay where they are read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    size = F.col("begin") + F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.max(size).alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start")))
    return files.join(F.broadcast(shards), "shard").select(
        (F.col("begin") + F.col("shard_start")).alias("start"), "doc_ids", "n_tokens", "words")


def decoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray]]:
    """For each file row its documents' ``doc_id, start, n_tokens``, all their
    ids in a row and where each document's end."""
    for batch in batches:
        for i in range(batch.num_rows):
            [row] = batch.slice(i, 1).to_pylist()
            sizes = np.array(row["n_tokens"], np.int64)
            ends = np.cumsum(sizes)
            yield ([pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes)],
                   unpack_ids(row["words"], int(ends[-1])), ends)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in token files: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and its ``ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, ends in decoded_rows(batches):
            offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))],
                                             names=["doc_id", "start", "n_tokens", "ids"])

    return placed_rows(spark, path).mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, with the CRC-32 of each document's ids,
    ``ids_crc32``, in place of the ids, which never leave the task."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, ids, ends in decoded_rows(batches):
            sums = [ids_checksum(x) for x in np.split(ids, ends[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed_rows(spark, path).mapInArrow(digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def ids_checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
