"""Removal of repeated strings against plain counting."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarn.llm import queries, suffix_dedup


def expected_rows(texts, width):
    """``key: (bytes, removed, spans, checksum)`` by counting every string of ``width`` bytes."""
    content = {key: (text or "").encode() for key, text in texts}
    times = Counter(hash(t[i:i + width]) for t in content.values() for i in range(len(t) - width + 1))
    rows = {}
    for key, t in content.items():
        gone = bytearray(len(t))
        for i in range(len(t) - width + 1):
            if times[hash(t[i:i + width])] > 1:
                gone[i:i + width] = b"\1" * width
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        rows[key] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return rows


def removed(docs, width):
    found = suffix_dedup.remove_repeated_bytes(docs, width=width).withColumn("text", F.sha2("text", 256)).collect()
    return {r[0]: tuple(r[1:]) for r in found}


def test_sorted_suffixes_match_counting():
    rng = random.Random(1)
    for _ in range(400):
        width, letters = rng.choice([1, 2, 3, 4, 5, 7, 9, 16, 20]), rng.choice([1, 2, 3, 26])
        draw = lambda n: bytes(rng.randrange(letters) for _ in range(n))
        core, texts = draw(60), []
        for _ in range(rng.randint(0, 8)):
            begin = rng.randrange(60)
            texts.append(draw(rng.randint(0, 30)) + core[begin:begin + rng.choice([0, rng.randint(0, 40)])])
        times = Counter(t[i:i + width] for t in texts for i in range(len(t) - width + 1))
        found = suffix_dedup.repeated_suffixes(texts, width)
        assert [f.tolist() for f in found] == [
            [i + width <= len(t) and times[t[i:i + width]] > 1 for i in range(len(t))] for t in texts]


@pytest.mark.parametrize("crowded", [suffix_dedup.CROWDED, 1])
def test_removal_matches_counting(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    # Made-up texts: copies, edited copies, a passage that many share, repetitions of all lengths, text outside ASCII.
    rng = random.Random(6)
    prose = lambda n: " ".join(f"wörd{rng.randrange(3000)}" for _ in range(n))
    base, passage = prose(120), prose(12)
    texts = [base, base, base, base[:400] + "#" + base[401:], base[:300] + base[310:], None, None, "", "x", "ab" * 30, "ab" * 2000, "a" * 99,
             "a" * 100, "a" * 101, "é" * 900, prose(20_000), prose(30) + base[100:260] + prose(5), "no end " * 400]
    texts += [prose(rng.randint(0, 9)) + passage + prose(rng.randint(0, 9)) for _ in range(60)] + [prose(80) for _ in range(20)]
    rows = [(7 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id bigint, text string, start int, anchor string")
    assert removed(docs, 100) == expected_rows(rows, 100)


def test_empty_table(spark):
    assert removed(spark.createDataFrame([], "doc_id bigint, text string"), 200) == {}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_counting(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
    found = queries.repeated_bytes_removed(spark, data_dir).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_rows(texts, 200)
