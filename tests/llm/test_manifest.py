"""The hash-tree manifest against a plain tree built in Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from tarn.llm import manifest, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record_digest(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(hashes, fanout):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


def way_up(levels, place, fanout):
    steps = []
    for level in levels[:-1]:
        first = place - place % fanout
        steps.append((level[first:place], level[place + 1:first + fanout]))
        place //= fanout
    return steps


def expected_proofs(rows, fanout):
    """``doc_id: (leaf, subroot, root, steps)`` of rows with the columns of FIELDS."""
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, record_digest(r))):
        parts.setdefault(row[2], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree([record_digest(r) for r in parts[p]], fanout) for p in names}
    top = tree([trees[p][-1][0] for p in names], fanout)
    return {row[0]: (trees[p][0][i], trees[p][-1][0], top[-1][0], way_up(trees[p], i, fanout) + way_up(top, n, fanout))
            for n, p in enumerate(names) for i, row in enumerate(parts[p])}


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_proofs_match_a_plain_tree(spark, fanout):
    # Made-up records: parts of 1 to 70 records, nulls, an empty text, equal texts, text outside ASCII.
    rows = [(i, None if i % 5 else "a", [None, "en", "é", "z", "Z"][min(i % 9, 4)], None if i % 4 == 0 else i, "" if i == 3 else "né" * (i % 3))
            for i in range(120)] + [(500, "x", "lone", 3, "one"), (None, "x", "en", 3, None)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id bigint, source string, lang string, n_chars int, text string, tree string, place int")
    found = manifest.dataset_manifest(docs, manifest.record_hash(*map(F.col, FIELDS)), fanout=fanout).withColumn(
        "folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    expected = expected_proofs(rows, fanout)
    assert len(found) == len(rows)
    for r in found:
        leaf, subroot, root, steps = expected[r["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (leaf, subroot, root, root)
        assert [tuple(s) for s in r["proof"]] == [("".join(b), "".join(a)) for b, a in steps]


def test_repeated_records_and_small_tables(spark):
    schema = "doc_id bigint, lang string, text string"
    manifested = lambda rows: manifest.dataset_manifest(spark.createDataFrame(rows, schema), manifest.record_hash(F.col("text"))).collect()
    assert manifested([]) == []
    one = manifested([(1, "en", "only")])[0]
    assert one["leaf"] == one["root"] == record_digest(["only"]) and one["proof"] == []
    twice = manifested([(1, "en", "same"), (1, "en", "same")])
    assert [r["root"] for r in twice] == [digest(record_digest(["same"]) * 2)] * 2


def test_document_proofs_find_altered_records(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select(*FIELDS).collect()
    expected = expected_proofs([tuple(r) for r in docs], 2)
    length = {r["doc_id"]: r["n_chars"] for r in docs}
    found = queries.manifest_proofs(spark, odd).collect()
    assert len(found) == len(docs)
    for r in found:
        leaf, subroot, root, steps = expected[r["doc_id"]]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf, subroot, root)
        assert r["proof_sha256"] == digest(*[h for b, a in steps for h in b + a])
        altered = zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and length[r["doc_id"]] is not None
        assert r["verified"] == (not altered) == (r["folded_root"] == root)
