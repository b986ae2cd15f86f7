"""Secrets in texts: certain patterns, and credentials that come in parts.

A key assignment, an access key id or a long hexadecimal string is reported
wherever it stands.  Weaker parts, such as a user name, a short ``pwd`` value
or a service address, mean little alone.  They are reported only when the
parts that complete them stand nearby, which an interval join finds.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.expressions import let, text_or_empty

#: Patterns that are reported wherever they match, in order of precedence.
CERTAIN = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: The value of an assignment; shorter values are dropped after matching, so
#: that a short value still uses up its text.
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
SHORTEST_VALUE = 6

#: Weak patterns, by the part of a credential that they can be.
WEAK = {
    "identifier": r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"""(?i)\b(?:pwd|pass|passphrase|auth|credentials?|private_?key|signature)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}""",
    "endpoint": r"""(?i)\b(?:host|server|endpoint|url|jdbc)["']?\x20*[:=]\x20*["']?[A-Za-z0-9./:@_-]{4,}""",
}
#: Lower-case words without which a pattern cannot match: a quick first test.
HINTS = {
    "assign": ("password", "passwd", "secret", "token", "api_key", "apikey"), "access": ("akia",), "hex": (),
    "identifier": ("user", "login", "account", "client", "access"),
    "key": ("pwd", "pass", "auth", "credential", "private", "signature"),
    "endpoint": ("host", "server", "endpoint", "url", "jdbc"),
}
#: Which part of a credential each certain pattern can be.
PART_OF = {"assign": "key", "access": "identifier", "hex": "key"}
#: The parts that must stand nearby before a weak one is reported.
NEEDS = {"identifier": ("key",), "key": ("identifier",), "endpoint": ("identifier", "key")}

SPAN = "struct<start:int,end:int,kind:string>"


def may_match(text: Column, kind: str) -> Column:
    """Whether ``kind`` can occur in the text, judged without its pattern."""
    needs_sign = text.contains("=") | text.contains(":") if kind in ("assign", *WEAK) else F.lit(True)
    return needs_sign & let(F.lower(text), lambda x: reduce(or_, (x.contains(h) for h in HINTS[kind]), F.lit(not HINTS[kind])))


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as an array of
    ``(start, end, kind)``, in code points with the end exclusive.

    The text is cut at the matches; the lengths of the pieces and of the
    matches then give the positions.
    """
    def placed(matches: Column) -> Column:
        pieces = F.split(text, pattern, -1)
        parts = F.zip_with(pieces, matches, lambda p, m: F.struct(F.length(p).alias("gap"), m.alias("match")))
        found = F.aggregate(
            F.filter(parts, lambda x: x["match"].isNotNull()),
            F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans")),
            lambda a, x: let(a["at"] + x["gap"], lambda start: F.struct(
                (start + F.length(x["match"])).alias("at"),
                F.when(lasting(x["match"]), F.array_append(a["spans"], F.struct(
                    start.alias("start"), (start + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind"))))
                .otherwise(a["spans"]).alias("spans"))),
            lambda a: a["spans"])
        return found

    def lasting(match: Column) -> Column:
        if kind != "assign":
            return F.lit(True)
        return F.length(F.regexp_extract(match, ASSIGNED, 1)) >= SHORTEST_VALUE

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(may_match(text, kind) & text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def sorted_spans(*arrays: Column) -> Column:
    """Spans of several kinds by start, equal starts in the order of the kinds."""
    kinds = [*CERTAIN, *WEAK]
    ranked = F.transform(F.concat(*arrays), lambda x: F.struct(
        x["start"], F.array_position(F.array(*map(F.lit, kinds)), x["kind"]).alias("rank"), x["end"], x["kind"]))
    return F.transform(F.sort_array(ranked), lambda x: F.struct(x["start"], x["end"], x["kind"]))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def linked_parts(parts: DataFrame, keys: list[str], scope: int) -> DataFrame:
    """The weak parts that have every part they need within ``scope`` code
    points (from start to start), out of ``keys, part, weak, start, end``.

    An interval join without pairs: positions fall into cells of ``scope``
    width, each cell keeps only the first and last start of each part, and a
    candidate meets its own cell and the two beside it.  In its own cell any
    start is near enough; beside it, only the nearest one matters.  So the
    join is linear however many parts a document holds.
    """
    cell = F.floor(F.col("start") / scope)
    cells = (parts.groupBy(*keys, cell.alias("cell"), F.col("part").alias("other"))
             .agg(F.min("start").alias("first"), F.max("start").alias("last")))
    reach = cells.select(*keys, "other", "first", "last", F.explode(
        F.array(*[F.col("cell") + d for d in (-1, 0, 1)])).alias("cell"))
    needs = F.create_map(*[x for k, v in NEEDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    near = ((F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope))
    weak = parts.where("weak").withColumn("cell", cell).withColumn("needs", needs[F.col("part")])
    met = (weak.join(reach, [*keys, "cell"]).where(near & F.array_contains("needs", F.col("other")))
           .groupBy(*keys, "part", "start", "end").agg(F.count_distinct("other").alias("met"),
                                                       F.first(F.size("needs")).alias("needed")))
    return met.where("met = needed").select(*keys, "part", "start", "end")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """Add an array column ``secrets`` of ``(start, end, kind)`` to ``docs``.

    Kinds are those of ``CERTAIN`` and, where their complements stand within
    ``scope`` code points, those of ``WEAK``.  Only documents that hold a weak
    part next to any other part take part in the join.  A null text has no
    secrets.  Rows are matched by key and text, so repeated rows, null keys
    and extra columns are kept as they are; an existing ``secrets`` column is
    replaced.
    """
    t = text_or_empty(text)
    certain = {k: spans_of(t, k, p) for k, p in CERTAIN.items()}
    weak = {k: spans_of(t, k, p) for k, p in WEAK.items()}
    own = docs.drop("secrets").withColumn("_base", sorted_spans(*certain.values()))

    id_columns = [F.col(key).alias("_key"), F.xxhash64(t).alias("_text")]
    any_weak = reduce(or_, (may_match(t, k) & t.rlike(p) for k, p in WEAK.items()))
    spans = docs.where(any_weak).select(*id_columns, sorted_spans(*certain.values(), *weak.values()).alias("spans"))
    roles = F.create_map(*[F.lit(x) for kv in (PART_OF | {k: k for k in WEAK}).items() for x in kv])
    parts = (spans.where(F.size("spans") > 1).select("_key", "_text", F.explode("spans").alias("s"))
             .select(F.coalesce(F.col("_key").cast("string"), F.lit("")).alias("_key"), "_text",
                     roles[F.col("s.kind")].alias("part"), F.col("s.kind").isin(*WEAK).alias("weak"),
                     F.col("s.start").alias("start"), F.col("s.end").alias("end")))
    linked = (linked_parts(parts, ["_key", "_text"], scope)
              .groupBy("_key", "_text")
              .agg(F.collect_list(F.struct("start", "end", F.col("part").alias("kind"))).alias("_linked")))
    joined = own.withColumns({"_key": F.coalesce(F.col(key).cast("string"), F.lit("")), "_text": F.xxhash64(t)}).join(
        linked, ["_key", "_text"], "left")
    none = F.array().cast(f"array<{SPAN}>")
    return (joined.withColumn("secrets", F.when(F.col("_linked").isNull(), F.col("_base")).otherwise(
        sorted_spans("_base", F.coalesce("_linked", none))))
        .select(*[F.col(f"`{c}`") for c in docs.columns if c != "secrets"], "secrets"))


def mask_spans(text: Column, spans: Column, mask: str = "[removed]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    def cut(sorted_by_start: Column) -> Column:
        state = F.aggregate(
            sorted_by_start,
            F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept")),
            lambda a, s: F.when(s["start"] < a["at"], F.struct(
                F.greatest(a["at"], s["end"]).alias("at"), a["kept"].alias("kept"))).otherwise(F.struct(
                    s["end"].alias("at"),
                    F.array_append(a["kept"], F.substring(text, a["at"] + 1, s["start"] - a["at"])).alias("kept"))))
        return let(state, lambda a: F.array_join(F.array_append(
            a["kept"], F.substring(text, a["at"] + 1, F.length(text))), mask))

    return F.when(F.size(spans) == 0, text).otherwise(let(spans, cut))
