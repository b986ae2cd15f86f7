"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, how often the mix should hold it.  Among all rates
that give each source its target number of words, entropy balancing takes the
ones closest (in relative entropy) to "every document once".  Those have the
form ``exp(tilt * size)`` with one tilt for each source, so the problem comes
down to its convex dual: find the tilts.  Newton steps do that, each one an
aggregation over the documents' sizes.  The rates are then rounded to whole
copies such that each source keeps its total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.llm.expressions import let, text_or_empty, words_of
from tarn.session import checkpoint_root

#: Documents of one source and size that one task ranks, on average.
CELL_DOCS = 4096
#: Range of the hash that deals copies among documents of one size.
DRAWS = 1 << 30
#: Newton steps after which sources that still move are left as they are.
MOST_STEPS = 80


def source_key(source: Column) -> Column:
    """A source's name that is never null, so that joins and groups match."""
    return F.when(source.isNull(), "-").otherwise(F.concat(F.lit("="), source))


def capped_targets(sources: DataFrame, weight: Column, cap: float) -> DataFrame:
    """Add ``target``, the words of each source in the mix: its share of all
    words by weight, at most ``cap`` times what it has, the excess shared
    again among the others.

    ``sources`` has one row for each source, with its ``source_size``.  Sharing
    the excess again and again ends at one level of words per weight for all
    sources below their cap.  In the order of the level at which they fill up,
    the capped sources come first, so running sums find that level.  These
    windows see all sources at once: one short row each.
    """
    order = Window.orderBy("full", "source_key")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def rest(total: str, taken: str) -> Column:
        return F.sum(total).over(everything) - F.coalesce(F.sum(taken).over(before), F.lit(0))

    levels = (sources.withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.lit(cap) * F.col("source_size"))
              .withColumn("full", F.col("limit") / F.col("weight"))
              .withColumn("level", rest("source_size", "limit") / rest("weight", "weight")))
    # The first source that stays below its cap fixes the level for the rest.
    first = F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "level"))).over(everything)
    return levels.withColumn("common", first["level"]).select(
        *sources.columns, F.coalesce(F.least("limit", F.col("common") * F.col("weight")), "limit").alias("target"))


def solve_tilts(counts: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """The ``tilt`` and ``scale`` of each source for which the words of its
    documents, each taken ``min(cap, exp(tilt * size / scale))`` times, make
    up its target.

    ``counts`` has ``source_key, size, n`` (documents of that size).  The total
    rises with the tilt, so every step narrows a bracket, and a Newton step
    that leaves the bracket is replaced by a bisection or, while one side is
    open, by a doubling.  A source whose target is the cap needs it everywhere
    and starts and stays at an infinite tilt.
    """
    words, endless = F.col("n") * F.col("size"), F.lit(float("inf"))
    scales = counts.groupBy("source_key").agg((F.sum(words * F.col("size")) / F.sum(words)).alias("scale"))
    state = targets.join(scales, "source_key").select(
        "source_key", "target", "scale",
        F.when(F.col("target") >= cap * F.col("source_size") * (1 - 1e-9), endless).otherwise(0.0).alias("tilt"),
        (-endless).alias("low"), endless.alias("high"), F.lit(False).alias("done"))
    for _ in range(MOST_STEPS):
        x, tilt = F.col("size") / F.col("scale"), F.col("tilt")
        free = F.exp(F.least(tilt * x, F.lit(50.0)))
        totals = (counts.join(state, "source_key").groupBy(*state.columns)
                  .agg(F.sum(words * F.least(F.lit(float(cap)), free)).alias("total"),
                       F.sum(F.when(free < cap, words * free * x).otherwise(0.0)).alias("slope"))
                  .withColumn("over", F.col("total") - F.col("target"))
                  .withColumn("low", F.when(F.col("over") > 0, F.col("low")).otherwise(tilt))
                  .withColumn("high", F.when(F.col("over") > 0, tilt).otherwise(F.col("high"))))
        newton = tilt - F.col("over") / F.when(F.col("slope") > 0, F.col("slope"))
        fallback = (F.when(F.col("high") == endless, 2 * F.abs(tilt) + 1).when(F.col("low") == -endless, -2 * F.abs(tilt) - 1)
                    .otherwise((F.col("low") + F.col("high")) / 2))
        done = (tilt == endless) | (F.abs("over") <= 1e-6 * F.col("target"))
        state = totals.select(
            "source_key", "target", "scale",
            F.when(done, tilt).when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(fallback).alias("tilt"),
            "low", "high", done.alias("done")).checkpoint()
        if state.where("not done").isEmpty():
            break
    return state.select("source_key", "scale", "tilt")


def whole_copies(counts: DataFrame, cap: int) -> DataFrame:
    """Round ``rate`` to whole ``copies`` for all documents of one source and size.

    From the largest size down, the words that rounding leaves over or short
    pass to the next smaller size, so a source ends within about half of its
    smallest document of its target.  A large document is rounded down where
    the smaller ones could not make up for rounding it up.  A source's row
    holds one entry for each distinct size, however many documents it has.
    """
    entry = "array<struct<size:bigint,copies:bigint>>"

    def step(a: Column, s: Column) -> Column:
        due = a["owed"] + s["rate"] * s["n"] * s["size"]
        near = F.least(F.greatest(F.round(due / s["size"]), F.lit(0.0)), F.lit(cap) * s["n"]).cast("bigint")
        after = due - near * s["size"] + s["rest_due"]
        down = (near > 0) & (after < 0) & (after + s["size"] <= cap * s["rest"])
        copies = near - F.when(down, 1).otherwise(0)
        return let(F.struct(due.alias("due"), copies.alias("copies")), lambda x: F.struct(
            (x["due"] - x["copies"] * s["size"]).alias("owed"),
            F.array_append(a["dealt"], F.struct(s["size"].alias("size"), x["copies"].alias("copies"))).alias("dealt")))

    words, smaller = F.col("n") * F.col("size"), Window.partitionBy("source_key").orderBy("size").rowsBetween(
        Window.unboundedPreceding, -1)
    rests = counts.withColumns({"rest": F.coalesce(F.sum(words).over(smaller), F.lit(0)),
                                "rest_due": F.coalesce(F.sum(words * F.col("rate")).over(smaller), F.lit(0.0))})
    entries = F.collect_list(F.struct("size", "n", "rate", "rest", "rest_due"))
    return (rests.groupBy("source_key").agg(F.sort_array(entries, False).alias("sizes"))
            .select("source_key", F.explode(F.aggregate(
                "sizes", F.struct(F.lit(0.0).alias("owed"), F.array().cast(entry).alias("dealt")), step,
                lambda a: a["dealt"])).alias("x"))
            .select("source_key", "x.size", "x.copies"))


def mix_sources(docs: DataFrame, weight: Column, key: str = "doc_id", text: str = "text", source: str = "source",
                cap: int = 3, draw: Column | None = None) -> DataFrame:
    """How often each document enters a mix of all sources by weight.

    ``weight`` is an expression over ``source_rank``, 0 for the first source by
    code point, null last.  Returns one row per document: ``key``, ``size``
    (words), ``source_size``, ``target`` (its source's words in the mix) and
    ``copies``, at most ``cap``.  The mix has as many words as the documents.

    Only keys, sources and sizes are shuffled, never texts.  Documents of one
    source and size share one rate, and a hash of ``draw``, by default the key,
    decides which of them get the odd copies, so runs agree; a common size is split into cells that
    are ranked apart.  Texts that are null or empty have size 0 and no copies;
    a null source is a source of its own; repeated keys are dealt one by one.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        F.col(key).alias("doc_key"), source_key(F.col(source)).alias("source_key"),
        F.size(words_of(text_or_empty(text))).cast("bigint").alias("size"),
        F.pmod(F.xxhash64(F.col(key) if draw is None else draw), F.lit(DRAWS)).alias("draw")).checkpoint()
    by_name = Window.orderBy(F.col("source_key") == "-", "source_key")
    sources = (rows.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("source_rank", F.row_number().over(by_name) - 1))
    targets = capped_targets(sources, weight, cap).select("source_key", "source_size", "target").checkpoint()
    counts = rows.where("size > 0").groupBy("source_key", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    rate = F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(50.0))))
    rated = counts.join(solve_tilts(counts, targets, cap), "source_key").withColumn("rate", rate)
    dealt = whole_copies(rated, cap).join(counts, ["source_key", "size"]).withColumn(
        "cells", F.ceil(F.col("n") / CELL_DOCS)).checkpoint()

    # Each cell's copies follow from the documents before it, so that the
    # cells of a size share its copies exactly.
    celled = (rows.join(dealt, ["source_key", "size"])
              .withColumn("cell", F.floor(F.col("draw") * F.col("cells") / DRAWS)))
    group = ["source_key", "size", "cell"]
    upto = Window.partitionBy("source_key", "size").orderBy("cell")
    until = F.floor(F.col("copies") * F.sum("here").over(upto) / F.col("n"))
    shares = (celled.groupBy(*group, "copies", "n").agg(F.count(F.lit(1)).alias("here")).withColumn("until", until)
              .select(*group, "here", (F.col("until") - F.coalesce(F.lag("until").over(upto), F.lit(0))).alias("share")))
    place = F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_key"))
    whole = F.floor(F.col("share") / F.col("here"))
    taken = (celled.select("doc_key", *group, place.alias("place")).join(shares, group)
             .select("doc_key", "source_key", "size", (whole + F.when(
                 F.col("place") <= F.col("share") - whole * F.col("here"), 1).otherwise(0)).cast("int").alias("copies")))
    empty = rows.where("size = 0").select("doc_key", "source_key", "size", F.lit(0).alias("copies"))
    return (taken.unionByName(empty).join(targets, "source_key")
            .select(F.col("doc_key").alias(key), "size", "source_size", "target", "copies"))
