"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each labelled with how
often it occurred before.  A sketch takes the few labelled shingles that a
random order puts first and keeps them in the order of the text.  Two texts
share a sketch when they agree on both the shingles and their order, so the
chance follows how much of one text can be aligned with the other.  Texts with
a common sketch are candidates; an alignment within a band then decides.  Large
groups of candidates are first joined by a few comparisons each; the rarest
shingles then rule out or name every link that may be left between the parts.

Similarity is the length of the longest common subsequence of shingles over the
number of shingles in either text: Jaccard similarity that respects order.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.words import BASE, WordHashes, mix, slices, window_hashes
from tarn.session import checkpoint_root, scratch_path, stored

#: Words in a shingle.
SHINGLE = 5
#: Sketches of a document, and shingles in each.  Two texts of similarity 0.8
#: share one sketch with a chance of about 0.8**6, so all 40 differ for about
#: five pairs in a million; two texts of similarity 0.3 share none of 40 in 97%.
SKETCHES = 40
ORDERED = 6
#: Texts of up to so many shingles also meet by what is left of them without a few.
SHORT = 10
#: Neighbours in a bucket that each member is compared with, besides its centre,
#: before the rest is searched by rare shingles.
NEIGHBOURS = 4
#: Up to so many keys go to every task, which spares shuffling all texts to find theirs.
FEW_KEYS = 1_000_000
#: Bits of a shingle's hash by which its frequency is counted.
SLOT_BITS = 20

_NOT_WORD = re.compile(r"[\W_]+")


def shingle_hashes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the five-word shingles of a text, in order.

    Words are runs of letters and digits in lower case, so case and
    punctuation do not matter.  A text of one to four words is one shingle; a
    text without any word, null included, has none.
    """
    words = hashes.of(_NOT_WORD.sub(" ", (text or "").lower()).split())
    return window_hashes(words, min(SHINGLE, len(words))) if len(words) else words


def numbered(shingles: np.ndarray) -> np.ndarray:
    """One hash for each shingle and how often it occurred before: all differ."""
    n = len(shingles)
    by_value = np.argsort(shingles, kind="stable")
    ordered = shingles[by_value]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    label = np.empty(n, np.uint64)
    label[by_value] = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    return mix(shingles + label * BASE)


def order_sketches(shingles: np.ndarray, count: int = SKETCHES, size: int = ORDERED) -> np.ndarray:
    """``count`` order-sensitive sketches of a shingle sequence.

    Each multiplies the labelled shingles by its own odd number, which orders
    them at random, and hashes the ``size`` first ones as they follow in the
    text.  Shorter texts use all their shingles.
    """
    n, labelled = len(shingles), numbered(shingles)
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    size, out = min(size, n), np.empty(count, np.uint64)
    step = max(1, (1 << 18) // n)  # sketches at a time, to bound memory for long texts
    for i in range(0, count, step):
        rank = labelled * factors[i:i + step, None]
        first = np.sort(np.argpartition(rank, size - 1, axis=1)[:, :size], axis=1)
        value = np.arange(i, i + len(rank), dtype=np.uint64)
        for k in range(size):
            value = mix(value * BASE + shingles[first[:, k]])
        out[i:i + step] = value
    return out


def short_sketches(shingles: np.ndarray, least: float) -> np.ndarray:
    """Hashes of a short shingle sequence and of all that is left of it without
    as many shingles as a text of similarity ``least`` may lack.

    Sketches of so few shingles hold nearly all of them, so one that is added or
    missing would change every sketch.  Two short texts that are similar enough
    have their common subsequence among these.
    """
    n, out = len(shingles), []
    for gone in range(int(n * (1 - least) + 1e-9) + 1):
        kept = shingles[np.array(list(combinations(range(n), n - gone)), np.int64)]
        value = np.full(len(kept), n - gone, np.uint64)
        for k in range(n - gone):
            value = mix(value * BASE + kept[:, k])
        out.append(value)
    return np.concatenate(out)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Common subsequence over union of two shingle sequences, or 0.0 where it
    must be below ``least``.

    To reach ``least``, at most ``(len(a) + len(b)) * (1 - least) / (1 + least)``
    shingles may stay unmatched, so partners lie no further apart than that.
    The alignment keeps one bit for each position of ``a`` within this band and
    advances all of them with a few integer operations per shingle of ``b``.
    """
    n, m = len(a), len(b)
    if min(n, m) < least * max(n, m):
        return 0.0
    band = int((n + m) * (1 - least) / (1 + least)) + 1
    places: dict[int, list[int]] = defaultdict(list)
    for i, value in enumerate(a.tolist()):
        places[value].append(i)
    # Bit i of ``row`` is 0 where the common subsequence grows at a[base + i].
    width = 2 * band + 1
    full = (1 << width) - 1
    row, base, matched = full, -band, 0
    whole: dict[int, int] = {}
    for j, value in enumerate(b.tolist()):
        if j:
            matched += not row & 1
            row = (row >> 1) | (1 << (width - 1))
            base += 1
        at = places.get(value)
        if at is None:
            continue
        if len(at) > 32:  # a common shingle: cut its bits out of one integer
            if value not in whole:
                whole[value] = sum(1 << i for i in at)
            bits = (whole[value] >> base if base > 0 else whole[value] << -base) & full
        else:
            bits = 0
            for i in at:
                if 0 <= i - base < width:
                    bits |= 1 << (i - base)
        if bits:
            hit = row & bits
            row = ((row + hit) | (row & ~bits)) & full
    matched += width - row.bit_count()
    return matched / (n + m - matched)


def may_align(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether two sets of labelled shingles share enough for a similarity of
    ``least``; order aside, so the alignment can only find fewer."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared * (1 + least) >= (len(a) + len(b)) * least - 1e-6


def sketch_table(docs: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """``doc_id, print, shingles, sketches`` of every document: a 128-bit
    fingerprint of its words, the number of shingles, and the sketches."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in chain.from_iterable(slices(x, 1) for x in batches):
            rows = []
            for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = shingle_hashes(content, hashes)
                n = len(found)
                steps = mix(np.arange(1, n + 1, dtype=np.uint64))
                mark = np.array([n, (found * steps).sum(), (mix(found) * steps).sum()], np.uint64)
                sketches = order_sketches(found) if n else found
                if 0 < n <= SHORT:
                    sketches = np.unique(np.concatenate([sketches, short_sketches(found, least)]))
                rows.append((doc, mark.tobytes(), n, sketches.view(np.int64).tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64())))]
                if rows else [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()))],
                names=["doc_id", "print", "shingles", "sketches"])

    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        sketch, "doc_id bigint, print binary, shingles int, sketches array<bigint>")


def candidate_pairs(members: DataFrame, first_round: bool) -> DataFrame:
    """Pairs ``a, b`` worth comparing, a few for each member of a bucket.

    ``members`` has ``bucket, doc_id, shingles, weight, class``; only members
    of different classes are paired.  Each meets the centre of its bucket, the
    member whose sketches are shared most widely, as the original of a family
    of copies is.  Later rounds add the next few members of other classes, so
    that smaller families in a bucket meet without its centre.
    """
    centre = F.max_by(F.struct("doc_id", "shingles", "class"), F.struct("weight", -F.col("doc_id")))
    pairs = (members.join(members.groupBy("bucket").agg(centre.alias("c")), "bucket")
             .where(F.col("class") != F.col("c.class"))
             .select(F.col("c.doc_id").alias("a"), F.col("doc_id").alias("b"),
                     F.col("c.shingles").alias("n"), F.col("shingles").alias("m")))
    if not first_round:
        # One member for each class and bucket: large families are one row here.
        heads = members.groupBy("bucket", "class").agg(
            F.max_by(F.struct("doc_id", "shingles"), F.struct("weight", -F.col("doc_id"))).alias("h"))
        order = Window.partitionBy("bucket").orderBy("h.shingles", "h.doc_id")
        pairs = pairs.unionByName(
            heads.select("h", F.array(*[F.lead("h", k).over(order) for k in range(1, NEIGHBOURS + 1)]).alias("next"))
            .select("h", F.explode("next").alias("o"))
            .where("o is not null").select(F.col("h.doc_id").alias("a"), F.col("o.doc_id").alias("b"),
                                           F.col("h.shingles").alias("n"), F.col("o.shingles").alias("m")))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n", "m").distinct())


def texts_of(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``texts`` with the columns of ``keys``, which has one row for each
    ``doc_id`` wanted and is stored."""
    return texts.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, "doc_id")


def verified_links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts align to at least ``least``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last = WordHashes(), (None, None, None)
        for batch in batches:
            kept = []
            a, b, one, other = (batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))
            for i in range(len(a)):
                if last[0] != a[i]:
                    found = shingle_hashes(one[i], hashes)
                    last = (a[i], found, numbered(found))
                found = shingle_hashes(other[i], hashes)
                kept.append(may_align(last[2], numbered(found), least) and aligned_similarity(last[1], found, least) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    close = pairs.where(F.least("n", "m") >= least * F.greatest("n", "m"))
    texts = texts_of(texts, stored(close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()))
    return (close.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a bigint, b bigint"))


def rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """``shingle, place, doc_id, shingles, class``: the rarest shingles of each
    text, as many as it takes for two texts of similarity ``least`` to share one.

    ``texts`` has ``doc_id, class, text``.  All texts sort their numbered
    shingles by one order, rare ones first.  Frequencies are counted by a part
    of the hash, so the table has a fixed size; shingles that fall together
    only seem more frequent, and any common order finds every pair.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                slots = numbered(shingle_hashes(text.as_py(), hashes)) >> np.uint64(64 - SLOT_BITS)
                np.add.at(total, slots.astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["slot", "n"])

    counted = (texts.select("text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
               .toArrow())
    frequency = np.zeros(1 << SLOT_BITS, np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in chain.from_iterable(slices(x, 2) for x in batches):
            found, taken, sizes = [], [], []
            for text in batch.column("text"):
                values = numbered(shingle_hashes(text.as_py(), hashes))
                n = len(values)
                order = np.lexsort((values, frequency[(values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]))
                found.append(values[order[:int(n * (1 - least) + 1e-9) + 1]].view(np.int64))
                taken.append(len(found[-1]))
                sizes.append(n)
            row = np.repeat(np.arange(batch.num_rows), taken)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found)), pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in taken])),
                 batch.column("doc_id").take(pa.array(row)), pa.array(np.array(sizes, np.int32)[row]),
                 batch.column("class").take(pa.array(row))],
                names=["shingle", "place", "doc_id", "shingles", "class"])

    return texts.select("doc_id", "class", "text").mapInArrow(
        rarest, "shingle bigint, place int, doc_id bigint, shingles int, class bigint")


def remaining_pairs(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Every pair ``a, b`` of different classes that may still be a link.

    ``members`` is as for ``candidate_pairs``, after its rounds.  Buckets of one
    class are done, and so are those of two members, who have met.  The texts
    of all others are paired by rare shingles: with the first one that two
    texts share at places i and j, they have at most ``min(n - i, m - j)`` in
    common, which must reach the number that ``least`` asks for.  Of the texts
    with a shingle, those of its largest class are never paired with each other.
    """
    unsettled = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("class").alias("x"), F.max("class").alias("y"))
                 .where("size > 2 and x != y").select("bucket"))
    left = stored(members.join(unsettled, "bucket", "left_semi").select("doc_id", "class").distinct())
    rare = stored(rare_shingles(texts_of(texts, left), least), "rare-shingles")
    largest = (rare.groupBy("shingle", "class").agg(F.count(F.lit(1)).alias("size"))
               .groupBy("shingle").agg(F.max_by("class", F.struct("size", "class")).alias("largest"), F.count(F.lit(1)).alias("classes"))
               .where("classes > 1").select("shingle", "largest"))
    shared = stored(rare.join(largest, "shingle"), "rare-shingles")
    one = shared.where("class != largest").select(
        "shingle", F.col("doc_id").alias("a"), F.col("shingles").alias("n"), F.col("place").alias("i"), F.col("class").alias("x"))
    other = shared.select("shingle", F.col("doc_id").alias("b"), F.col("shingles").alias("m"), F.col("place").alias("j"),
                          F.col("class").alias("y"), (F.col("class") == F.col("largest")).alias("in_largest"))
    common = (F.col("n") + F.col("m")) * (least / (1 + least)) - 1e-6
    return (one.join(other, "shingle").where((F.col("x") != F.col("y")) & (F.col("in_largest") | (F.col("a") < F.col("b")))
                                             & (F.col("n") - F.col("i") >= common) & (F.col("m") - F.col("j") >= common))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                    F.when(F.col("a") < F.col("b"), F.col("n")).otherwise(F.col("m")).alias("n"),
                    F.when(F.col("a") < F.col("b"), F.col("m")).otherwise(F.col("n")).alias("m")).distinct())


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes that links connect; each takes its smallest member's id.

    Works on one row per linked class: every class adopts the smallest class
    within two links until nothing changes, which takes a number of rounds near
    the logarithm of the longest chain.
    """
    ends = classes.select("doc_id", "class")
    edges = stored(links.join(ends.toDF("a", "x"), "a").join(ends.toDF("b", "y"), "b").where("x != y")
                   .select(F.explode(F.array(F.struct(F.col("x"), F.col("y")), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))).alias("e"))
                   .select("e.x", "e.y").distinct(), "links")
    labels = stored(edges.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.toDF("y", "other"), "y").groupBy("x").agg(F.min("other").alias("near"))
                .join(labels, "x").select("x", F.least("near", "label").alias("label"), F.col("label").alias("was")))
        jumped = stored(near.join(labels.toDF("label", "next"), "label", "left")
                        .select("x", F.least("label", F.coalesce("next", "label")).alias("label"), "was"), "labels")
        labels = jumped.select("x", "label")
        if jumped.where("label != was").isEmpty():
            break
    return (classes.join(labels.withColumnRenamed("x", "class"), "class", "left")
            .withColumn("class", F.coalesce("label", "class")).drop("label"))


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """The class of near-duplicates of every document: ``doc_id, class_id``.

    ``class_id`` is the smallest key in the class; a document without copies
    is a class of its own.  Texts with equal words are one class from the
    start and enter as one row, so exact copies cost one aggregation however
    many there are.  Texts without a word, null included, equal each other.
    Keys must be unique and not null.

    Buckets of equal sketches are not expanded to all pairs.  Members meet
    their bucket's centre first; then members of different classes meet a few
    neighbours, again and again until a round links nothing new.  Where a bucket
    still holds several classes, every pair between them that rare shingles do
    not rule out is compared at last.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "sketches")
    sketch_table(docs, key, text, least).write.parquet(path)
    sketched = spark.read.parquet(path)
    exact = sketched.groupBy("print").agg(F.min("doc_id").alias("class"))
    same = sketched.select("doc_id", "print").join(exact, "print").select("doc_id", F.col("class").alias("head"))

    heads = sketched.join(exact.select(F.col("class").alias("doc_id")), "doc_id", "left_semi").where("shingles > 0")
    placed = heads.select("doc_id", "shingles", F.explode("sketches").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = placed.join(sizes, "bucket")
    weights = shared.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    members = stored(shared.select("bucket", "doc_id", "shingles").join(weights, "doc_id"), "members")

    classes = stored(members.select("doc_id").distinct().withColumn("class", F.col("doc_id")), "classes")
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    tried, first = None, True
    while True:
        pairs = candidate_pairs(members.join(classes, "doc_id"), first)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        links = stored(verified_links(pairs, texts, least), "links")
        done = links.isEmpty()
        if done and not first:
            break
        if not done:
            classes = stored(merge_classes(classes, links), "classes")
        tried = pairs.select("a", "b") if tried is None else tried.unionByName(pairs.select("a", "b"))
        first = False
    rest = stored(remaining_pairs(members.join(classes, "doc_id"), texts, least).join(tried, ["a", "b"], "left_anti"), "pairs")
    links = stored(verified_links(rest, texts, least), "links")
    if not links.isEmpty():
        classes = merge_classes(classes, links)
    return (same.join(classes.withColumnRenamed("doc_id", "head"), "head", "left")
            .select("doc_id", F.coalesce("class", "head").alias("class_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with only the first document, by key, of each class of near-duplicates."""
    classes = near_duplicate_classes(docs, key, text, least)
    return docs.join(classes.where("doc_id = class_id").select(F.col("doc_id").alias(key)), key, "left_semi")
