"""Line-first text cleaning: judge lines, remove those that fail, then judge
the document by how much text it lost.

A page of prose with a menu above it keeps its prose; a page that is mostly
menu, notices or symbols goes.  Everything is one projection over the
documents: no shuffle, and a row is never split.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.expressions import SPACE_RUN, SPACES, let, text_or_empty, words_of

#: Marks that carry no prose when they pile up.
SYMBOLS = r"[#*$%&|<>]+"

#: Phrases of page furniture: cookie notices, legal lines, script warnings.
BOILERPLATE = (
    "accept all cookies", "accept cookies", "all rights reserved", "cookie policy", "cookie settings",
    "enable javascript", "javascript is disabled", "lorem ipsum", "privacy policy", "sign up for our newsletter",
    "subscribe to our newsletter", "terms of service", "terms of use", "use of cookies", "uses cookies",
)

#: Marks between the labels of a menu, as in "Home | News | Contact".
SEPARATORS = ("|", "»", "›", "•", "·")
MENU = r"^[^|»›•·]{1,40}([|»›•·][^|»›•·]{1,40}){2,}[|»›•·]?\s*$"


def symbol_count(text: Column) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))


def line_fails(line: Column, max_symbol_share: float = 0.1, max_boilerplate_chars: int = 300) -> Column:
    """Whether one line is page furniture rather than text.

    * punctuation: no letter or digit at all, or more than
      ``max_symbol_share`` of its characters are symbols;
    * navigation: short labels between at least two menu separators;
    * boilerplate: a furniture phrase in a line of at most
      ``max_boilerplate_chars`` characters (a long paragraph may mention one).

    A line without any word never fails; it holds no text to lose.
    """
    size = F.length(line)
    separated = reduce(or_, (line.contains(mark) for mark in SEPARATORS))
    phrase = let(F.lower(line), lambda x: reduce(or_, (x.contains(p) for p in BOILERPLATE)))
    return (F.btrim(line, F.lit(SPACES)) != "") & (
        (symbol_count(line) > max_symbol_share * size) | ~line.rlike(r"[\p{L}\p{N}]")
        | (separated & line.rlike(MENU)) | ((size <= max_boilerplate_chars) & phrase))


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least
    twice in the same text, first occurrence included.

    Windows are compared by 64-bit hash.  Texts without a repeat, nearly all
    of them, stop after one distinct count; the others sort their windows, so
    the cost is n log n for a text of any length.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeats = let(placed, lambda s: F.filter(
            s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"]))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeats, lambda x: x["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, at: F.struct((a["n"] + at + width - F.greatest(a["end"], at)).alias("n"),
                                   (at + width).alias("end")),
            lambda a: a["n"])

    def of_hashes(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - width)
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    return F.when(F.size(words) <= width, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), of_hashes))


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5, min_words: int = 20,
                max_repeated: float = 0.3) -> DataFrame:
    """Add a struct column ``quality`` to ``docs`` and leave the rest as it is.

    ``quality`` holds the measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; ``base_failed`` (fewer than
    ``min_words`` words, or over ``max_repeated`` of them in repeated
    windows); ``cleaned``, the text without its failed lines; ``lost``, the
    share of word characters that went with them; and ``kept``, false for
    documents that failed or lost more than ``max_lost``.

    A null text counts as empty: all measures are 0 and it is not kept.  An
    existing ``quality`` column is replaced.
    """
    source = text_or_empty(text)

    def judged(t: Column) -> Column:
        lines = F.split(t, "\n", -1)
        full = F.filter(lines, lambda x: F.btrim(x, F.lit(SPACES)) != "")
        words = let(words_of(t), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_window_words(w).cast("long").alias("n_repeat_words")))
        return F.struct(
            t.alias("text"), words.alias("words"), symbol_count(t).cast("long").alias("n_symbols"),
            let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.filter(lines, lambda x: line_fails(x)).alias("failed"))

    def verdict(m: Column) -> Column:
        n, chars = m["words"]["n_words"], m["words"]["word_chars"]
        failed = (n < min_words) | (m["words"]["n_repeat_words"] > max_repeated * n)
        lost = F.when(F.size(m["failed"]) == 0, 0.0).otherwise(
            F.length(F.regexp_replace(F.array_join(m["failed"], ""), SPACE_RUN, "")) / chars)
        cleaned = F.when(F.size(m["failed"]) == 0, m["text"]).otherwise(
            F.array_join(F.filter(F.split(m["text"], "\n", -1), lambda x: ~line_fails(x)), "\n"))
        return let(F.struct(failed.alias("failed"), lost.alias("lost")), lambda v: F.struct(
            n.alias("n_words"), chars.alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["n_dup_lines"].alias("n_dup_lines"), m["words"]["n_repeat_words"].alias("n_repeat_words"),
            v["failed"].alias("base_failed"), cleaned.alias("cleaned"), v["lost"].alias("lost"),
            (~v["failed"] & (v["lost"] <= max_lost)).alias("kept")))

    return docs.withColumn("quality", let(let(source, judged), verdict))
