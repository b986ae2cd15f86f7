"""The text operators against brute-force versions, on small made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarn.llm import mixing, near_dedup, repeat_removal, secret_scan, text_quality
from tarn.llm.words import WordHashes, window_hashes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs():
    """Invented texts with copies, shared passages, nulls, blanks and long rows."""
    rng = random.Random(7)
    passage, base = prose(rng, 60), prose(rng, 200)
    texts = [base, base, base.replace("w1", "v1", 1), None, "", " \t\n", "one", prose(rng, 30) + "\n" + passage,
             passage + " " + prose(rng, 40), "again " * 300, "again " * 200, prose(rng, 20_000), passage, None]
    texts += [prose(rng, rng.randrange(1, 300)) for _ in range(20)]
    return [(i * 3, t, f"s{i % 4}" if i % 7 else None) for i, t in enumerate(texts)]


@pytest.fixture
def docs(spark, odd_docs):
    rows = [(i, t, s, "clash", 1) for i, t, s in odd_docs]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string, class int")


def repeated_words(words, width=8):
    at = defaultdict(list)
    for i in range(len(words) - width + 1):
        at[tuple(words[i:i + width])].append(i)
    return len({p + k for v in at.values() if len(v) > 1 for p in v for k in range(width)})


def test_quality_measures_match_brute_force(docs):
    for row in text_quality.clean_lines(docs).collect():
        text, q = row["text"] or "", row["quality"]
        words = WORDS.findall(text)
        assert (q["n_words"], q["word_chars"]) == (len(words), sum(map(len, words)))
        assert q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert q["n_repeat_words"] == repeated_words(words)
        assert q["base_failed"] == (len(words) < 20 or q["n_repeat_words"] > 0.3 * len(words))


def test_quality_removes_furniture_and_keeps_prose(spark):
    # Made-up page text: a menu and a notice around ordinary sentences.
    body = "The river rose again in spring and the lower fields stood under water for three long weeks before it fell."
    rows = [(1, f"Home | News | Contact\n{body}\nAll rights reserved."), (2, "Home | News | Contact\n" * 9 + body), (3, body)]
    found = {r["id"]: r["quality"] for r in text_quality.clean_lines(spark.createDataFrame(rows, "id int, text string"), max_lost=0.5).collect()}
    assert found[1]["cleaned"] == body and found[3]["cleaned"] == body
    assert found[3]["kept"] and found[1]["kept"] and not found[2]["kept"]


def test_repeated_lines_count_once_each(spark):
    rows = [("a b\n\na b\n \na b\nc",), (None,)]
    found = text_quality.clean_lines(spark.createDataFrame(rows, "text string")).select("quality.n_dup_lines").collect()
    assert [r[0] for r in found] == [2, 0]


def test_secret_spans_and_links(spark):
    # Made-up credentials for this test.
    hexes = "0123456789abcdef01234567"
    rows = [(1, f'é token = "{hexes}"'), (2, "token=ab password: xyz123"), (3, "AKIA" + "A1" * 8), (4, "pwd = hunter22x"),
            (5, "user = ann\npwd = hunter22x"), (6, "user = ann " + "x " * 400 + "pwd = hunter22x"), (7, None), (7, None),
            (None, ""), (8, "token=secret:abcdefgh")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs).withColumn("masked", secret_scan.mask_spans(
        F.coalesce("text", F.lit("")), F.col("secrets"), "*")).collect()
    by_id = defaultdict(list)
    for r in found:
        by_id[r["doc_id"]].append(([tuple(s) for s in r["secrets"]], r["masked"]))
    assert by_id[1] == [([(2, 35, "assign"), (11, 35, "hex")], 'é *"')]
    assert by_id[2] == [([(9, 25, "assign")], "token=ab *")]
    assert by_id[3] == [([(0, 20, "access")], "*")]
    assert by_id[4] == [([], "pwd = hunter22x")] and by_id[6][0][0] == []
    assert [s[2] for s in by_id[5][0][0]] == ["identifier", "key"] and by_id[5][0][1] == "*\n*"
    assert len(by_id[7]) == 2 and by_id[None] == [([], "")]
    assert by_id[8] == [([(0, 12, "assign")], "*:abcdefgh")]


def test_mix_meets_targets(docs, odd_docs):
    weight = F.when(F.col("source_rank") == 0, 1.0).otherwise(2.0)
    longest = max(odd_docs, key=lambda d: len(d[1] or ""))[0]  # more than its source's whole target
    rows = mixing.mix_sources(docs.where(F.col("doc_id") != longest), weight).collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, _, _ in odd_docs if i != longest]
    source = {i: s for i, _, s in odd_docs}
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[source[r["doc_id"]]] += r["copies"] * r["size"]
        sizes[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for s in target:
        assert target[s] <= 3 * sizes[s] + 1e-6
        assert taken[s] == pytest.approx(target[s], rel=0.05)


def test_capped_targets_share_the_excess(spark):
    sources = spark.createDataFrame([("=a", 10), ("=b", 100), ("=c", 890)], "source_key string, source_size bigint")
    found = {r[0]: r[2] for r in mixing.capped_targets(sources, F.lit(1), 3).collect()}
    assert found == pytest.approx({"=a": 30, "=b": 300, "=c": 670})


def common_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def test_alignment_matches_the_full_table():
    rng = random.Random(2)
    for _ in range(500):
        values = rng.choice([2, 5, 1000])
        a = [rng.randrange(values) for _ in range(rng.randint(1, 60))]
        b = [x for x in a if rng.random() > 0.07] or [0]
        b.insert(rng.randint(0, len(b)), rng.randrange(values))
        common = common_subsequence(a, b)
        exact = common / (len(a) + len(b) - common)
        found = near_dedup.aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
        assert found == pytest.approx(exact) if exact >= 0.8 else found < 0.8


def test_near_duplicate_classes(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = prose(rng, 200).split()
        family = [" ".join(words)]
        for _ in range(4):  # one changed word costs five of 196 shingles
            changed = list(words)
            changed[rng.randrange(200)] = "changed"
            family.append(" ".join(changed))
        texts.append(family)
    rows = [(10 * i + j, t) for i, family in enumerate(texts) for j, t in enumerate(family)]
    rows += [(1000 + i, texts[0][0].upper() + ".") for i in range(30)] + [(2000, None), (2001, ""), (2002, "one two"), (2003, "two one")]
    found = dict(near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert len(found) == len(rows)
    assert all(found[10 * i + j] == 10 * i for i in range(12) for j in range(5))
    assert all(found[1000 + i] == 0 for i in range(30))
    assert (found[2000], found[2001], found[2002], found[2003]) == (2000, 2000, 2002, 2003)


@pytest.mark.parametrize("stage", [corpus_pipeline.near_duplicates, corpus_pipeline.mixture])
def test_stages_keep_rows_with_null_and_repeated_ids(spark, stage):
    rng = random.Random(13)
    rows = [(i, prose(rng, 50), "one") for i in (None, None, 5, 5, 5, 6)]
    found = stage(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, rows))


def test_short_texts_with_a_word_more(spark):
    # Made-up texts of 7 to 13 words, each followed by itself with words added.
    rng, rows = random.Random(12), []
    for i, (n, more) in enumerate([(7, 1), (8, 1), (9, 1), (10, 1), (11, 1), (12, 2), (13, 1)] * 6):
        text = prose(rng, n)
        rows += [(2 * i, text), (2 * i + 1, f"{text} {prose(rng, more)}")]
    found = dict(near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    # Seven and eight words make three and four shingles: 0.75 is too little.
    assert found == {i: i if i // 2 % 7 == 0 else i - i % 2 for i, _ in rows}


def test_edited_copies_without_their_original(spark):
    # Made-up texts: each differs from the lost original in two to four words.
    rng, hashes = random.Random(11), near_dedup.WordHashes()
    original, texts = prose(rng, 200).split(), []
    for i in range(400):
        words = list(original)
        for k, at in enumerate(rng.sample(range(200), rng.randint(2, 4))):
            words[at] = f"new{i}x{k}"
        texts.append(" ".join(words))
    shingles = [near_dedup.shingle_hashes(t, hashes) for t in texts]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and near_dedup.aligned_similarity(shingles[i], shingles[j], 0.8) >= 0.8:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert dict(found.collect()) == dict(enumerate(classes))


def test_window_symbols_depend_on_the_window_alone():
    rng, hashes = random.Random(5), WordHashes()
    for _ in range(60):
        values, width = rng.choice([1, 2, 3, 10, 500]), rng.choice([4, 10, 50])
        core = [b"%d" % rng.randrange(values) for _ in range(2 * width)]
        seen = {}
        for _ in range(3):
            ends = [[b"%d" % rng.randrange(values) for _ in range(rng.randint(0, 40))] for _ in range(2)]
            words = np.concatenate([[np.uint64(1)], hashes.of(ends[0] + core + ends[1]), [np.uint64(1)]])
            starts = np.arange(1, len(words) - width)
            for window, symbol in zip(window_hashes(words[1:-1], width), repeat_removal.window_symbols(words, starts, width)):
                assert seen.setdefault(int(window), int(symbol)) == int(symbol)


def test_repeat_removal_matches_brute_force(docs, odd_docs):
    first, expected = {}, {}
    for i, text, _ in odd_docs:
        words = WORDS.findall(text or "")
        gone = set()
        for p in range(len(words) - 49):
            if first.setdefault(tuple(words[p:p + 50]), i) < i:
                gone.update(range(p, p + 50))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = repeat_removal.remove_repeats(docs).withColumn("text", F.sha2("text", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected


@pytest.mark.parametrize("operator", [
    text_quality.clean_lines, secret_scan.find_secrets, near_dedup.near_duplicate_classes, repeat_removal.remove_repeats,
    lambda d: mixing.mix_sources(d, F.lit(1))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
