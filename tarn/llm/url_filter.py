"""Allow or block URLs: rules first, then a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled URLs, so the fit runs on the
driver over a bounded sample; scoring runs where the URLs are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.page_text import host_and_path
from tarn.llm.words import BASE, mix

#: Hashed features, and the lengths of the character n-grams behind them.
FEATURES = 1 << 15
GRAMS = (2, 3, 4, 5)


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``, or null.

    A rule fits its host and every subdomain if the path starts with its own.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        here = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        fits = F.when(here, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fits)
    return fits


def gram_features(hosts: Sequence[str], paths: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all n-grams of some URLs, and the URL of each.

    Host and path have their own marks at both ends, so ``^ad`` at the start
    of a host differs from the same letters elsewhere.
    """
    texts = [f"\x01{h}\x02{p}\x03".encode() for h, p in zip(hosts, paths)]
    raw = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    features, rows, value = [], [], raw
    for size in range(2, max(GRAMS) + 1):
        value = value[:-1] * BASE + raw[size - 1:]
        if size in GRAMS:
            same = owner[:-size + 1] == owner[size - 1:]
            features.append((mix(value[same]) % np.uint64(FEATURES)).astype(np.int64))
            rows.append(owner[:-size + 1][same])
    return np.concatenate(features), np.concatenate(rows)


def scores(hosts: Sequence[str], paths: Sequence[str], weights: np.ndarray) -> np.ndarray:
    """Log-odds that each URL is to be blocked; the last weight is the bias."""
    if not len(hosts):
        return np.empty(0)
    features, rows = gram_features(hosts, paths)
    total = np.bincount(rows, weights[features], len(hosts))
    return total / np.sqrt(np.maximum(np.bincount(rows, minlength=len(hosts)), 1)) + weights[-1]


def fit_weights(hosts: Sequence[str], paths: Sequence[str], blocked: np.ndarray, rounds: int = 200,
                penalty: float = 1e-4, rate: float = 2.0) -> np.ndarray:
    """Weights of the logistic regression, by gradient steps with momentum.

    Both classes count alike, however many URLs each has.  With one class only,
    or no URL, all weights but the bias stay zero.
    """
    weights = np.zeros(FEATURES + 1)
    n, hits = len(blocked), int(np.sum(blocked))
    if not hits or hits == n:
        weights[-1] = 1.0 if hits else -1.0
        return weights
    features, rows = gram_features(hosts, paths)
    norm = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))
    share = np.where(blocked, 0.5 / hits, 0.5 / (n - hits))
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        ahead = weights + 0.9 * speed
        odds = np.bincount(rows, ahead[features], n) * norm + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - blocked) * share
        slope = np.append(np.bincount(features, (error * norm)[rows], FEATURES), error.sum()) + penalty * ahead
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return weights


def train_url_filter(labelled: DataFrame, url: str = "url", blocked: str = "blocked", most_rows: int = 20_000) -> np.ndarray:
    """Fit the classifier on at most ``most_rows`` labelled URLs.

    The sample takes the smallest hashes of the URLs within each class, half
    from each, so it is the same for every run and partitioning.  Null labels
    are left out.
    """
    host, path = host_and_path(F.col(url))
    rows = labelled.where(F.col(blocked).isNotNull()).select(
        host.alias("host"), path.alias("path"), F.col(blocked).cast("boolean").alias("blocked")).distinct()
    order = F.xxhash64("host", "path")
    sample = [r for side in (True, False) for r in rows.where(F.col("blocked") == side)
              .orderBy(order, "host", "path").limit(most_rows // 2).collect()]
    return fit_weights([r["host"] for r in sample], [r["path"] for r in sample],
                       np.array([r["blocked"] for r in sample], bool))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], weights: np.ndarray, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: ``key, host, path, rule, verdict, score``.

    ``verdict`` is that of the longest rule that fits, whose text is ``rule``;
    without one it is ``block`` where the classifier's log-odds ``score`` are
    above zero, else ``allow``.  A null URL, or one without ``://``, has an
    empty host and path and is judged by the classifier.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = scores(batch.column("host").to_pylist(), batch.column("path").to_pylist(), weights)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             names=[*batch.schema.names, "score"])

    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    kind = parts.schema["key"].dataType.simpleString()
    scored = parts.mapInArrow(score, f"key {kind}, host string, path string, score double")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("fit", rule).select(
        F.col("key").alias(key), "host", "path", "fit.rule",
        F.coalesce("fit.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
