"""Token counts over lines of free text.

Tokens are exploded inside the scan stage and counted with a partial
(map-side) aggregation, so a frequent word is summed in every task before
the shuffle and never arrives at one reducer as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.text import tokens


def token_rows(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(tokens(F.col(text_col))).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``word, count`` for every distinct token."""
    return token_rows(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 100, text_col: str = "value") -> DataFrame:
    """The ``k`` most frequent tokens, ties by code-point order of the token."""
    top = word_count(lines, text_col).orderBy(F.desc("count"), F.asc("word")).limit(k)
    order = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def approx_top_words(lines: DataFrame, k: int = 100, max_items_tracked: int = 65536,
                     text_col: str = "value") -> DataFrame:
    """Heavy hitters with estimated counts from a frequent-items sketch.

    Each task keeps a fixed-size sketch, the sketches merge, and the count
    error is about ``3.5 / max_items_tracked`` of all tokens, whatever the
    number of distinct tokens.
    """
    sketch = F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})")
    return (token_rows(lines, text_col)
            .agg(sketch.alias("top"))
            .select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("bigint").alias("approx_count")))


def approx_distinct_words(lines: DataFrame, lg_k: int = 16, text_col: str = "value") -> DataFrame:
    """HyperLogLog estimate of the number of distinct tokens.

    Each task folds its tokens into a sketch of ``2 ** lg_k`` registers and
    only the sketches are merged; the relative standard error is about
    ``1.04 / sqrt(2 ** lg_k)`` (0.4% for ``lg_k = 16``).
    """
    sketch = F.hll_sketch_agg("word", lg_k)
    return token_rows(lines, text_col).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_distinct"))


def word_index(lines: DataFrame, limit: int = 1_000_000, key: str = "line_id", text_col: str = "value") -> DataFrame:
    """``word, line_id, count, weight``: the lines that hold each word.

    The weight is the count times the logarithm of how many times more lines
    there are than lines with the word, so a word on every line weighs nothing.
    A word on more than ``limit`` lines would meet its number of lines in one
    task; its rows are dealt to several, and the number is repeated for each.
    """
    total = lines.count()
    held = (lines.select(F.col(key), F.explode(tokens(F.col(text_col))).alias("word"))
            .groupBy("word", key).agg(F.count(F.lit(1)).alias("count")))
    spread = held.groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    shares = F.ceil(F.col("lines") / F.lit(limit)).cast("int")
    common = spread.where(F.col("lines") > limit).select("word", shares.alias("shares"))
    dealt = (held.join(F.broadcast(common), "word", "left")
             .withColumn("share", F.pmod(F.hash(key), F.coalesce("shares", F.lit(1)))))
    repeated = spread.select("word", "lines", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    return (dealt.join(repeated, ["word", "share"])
            .select("word", key, "count", (F.col("count") * F.ln(F.lit(total) / F.col("lines"))).alias("weight")))


def write_word_index(index: DataFrame, path: str, key: str = "line_id") -> None:
    """Write the index in the order of its words.

    Each file then holds a short range of words, and a search skips all files and
    row groups whose range leaves out its word.
    """
    index.repartitionByRange("word", key).sortWithinPartitions("word", key).write.parquet(path)


def search_lines(index: DataFrame, words: list[str], k: int = 10, key: str = "line_id") -> DataFrame:
    """The ``k`` lines with the highest summed weight of the ``words``, ties by line."""
    return (index.where(F.col("word").isin(words)).groupBy(key).agg(F.sum("weight").alias("score"))
            .orderBy(F.desc("score"), key).limit(k))
