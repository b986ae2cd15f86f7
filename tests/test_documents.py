import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tarn.operators import documents as ops
from tarn.plans import documents
from tarn.sources import json_docs
from tests.compare import assert_matches_sql, assert_same_rows

ORACLES = [
    (documents.few_awards_or_contrib, documents.FEW_AWARDS_OR_CONTRIB_SQL),
    (documents.find_by_name, documents.FIND_BY_NAME_SQL),
    (documents.push_contrib, documents.PUSH_CONTRIB_SQL),
    (documents.set_comments, documents.SET_COMMENTS_SQL),
    (documents.pull_awards_of_year, documents.PULL_AWARDS_OF_YEAR_SQL),
    (documents.bio_collection_updates, documents.BIO_COLLECTION_UPDATES_SQL),
    (documents.shared_contributions, documents.SHARED_CONTRIBUTIONS_SQL),
    (documents.distinct_award_givers, documents.DISTINCT_AWARD_GIVERS_SQL),
    (documents.multi_award_winners, documents.MULTI_AWARD_WINNERS_SQL),
    (documents.doc_with_largest_id, documents.DOC_WITH_LARGEST_ID_SQL),
    (documents.first_doc_awarded_by, documents.FIRST_DOC_AWARDED_BY_SQL),
    (documents.award_counts, documents.AWARD_COUNTS_SQL),
    (documents.ids_by_birth_year, documents.IDS_BY_BIRTH_YEAR_SQL),
    (documents.id_extremes, documents.ID_EXTREMES_SQL),
    (documents.flatten_bio_awards, documents.FLATTEN_BIO_AWARDS_SQL),
    (documents.bio_profile, documents.BIO_PROFILE_SQL),
    (documents.bio_jsonl_roundtrip, documents.BIO_JSONL_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, query, sql, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def _id(n=None, oid=None):
    return (1, n, None) if oid is None else (2, None, oid)


def _award(a, by, year):
    return (a, by, year)


@pytest.fixture
def docs(spark):
    t = dt.datetime
    rows = [
        (_id(1), (None, "Ann", "Lee"), "Dr", t(1950, 1, 1), None, ["Knots", "Knots"],
         [_award("A", "Guild", "2011"), _award("B", " Guild", " 2011 "), _award("C", None, "unknown")], None),
        (_id(2), ("al", "Ann", "Lee"), None, None, t(2000, 6, 1), None, [], None),
        (_id(3), (None, "Ann", "Lee"), None, t(1960, 5, 5), None, ["Knots"], None, ["old"]),
        (_id(oid="00000000000000000000000a"), (None, "Bo", "Kim"), None, None, None, [],
         [_award("A", "Guild", "2001"), _award("A", "League", "2001")], None),
    ]
    return spark.createDataFrame(rows, ops.BIO_SCHEMA)


def test_missing_and_empty_arrays_differ(docs):
    ids = {r.id.num for r in ops.few_awards_or_contrib(docs, 3, "Knots").collect()}
    assert ids == {1, 2, 3, None}
    ids = {r.id.num for r in ops.few_awards_or_contrib(docs, 2, "none").collect()}
    assert ids == {2}
    pulled = {r.id.num or r.id.oid: r.awards for r in ops.pull_awards_of_year(docs, 2011).collect()}
    assert [a.award for a in pulled[1]] == ["C"]
    assert pulled[3] is None and pulled[2] == []


def test_updates_touch_lowest_matching_id(docs):
    pushed = {r.id.num: r.contribs for r in ops.push_contrib(docs, "Ann", "Lee", "Knots").collect()}
    assert pushed[1] == ["Knots", "Knots", "Knots"] and pushed[3] == ["Knots"] and pushed[2] is None
    none = {r.id.num: r.contribs for r in ops.push_contrib(docs, "No", "One", "x").collect()}
    assert none[1] == ["Knots", "Knots"]
    set_ = {r.id.num: r.comments for r in ops.set_comments(docs, "Ann", "Lee", ["x"]).collect()}
    assert set_[1] == ["x"] and set_[3] == ["old"]


def test_shared_contributions_and_winners(docs):
    got = {r.contrib: [(p.first, p.last, p.aka) for p in r.people]
           for r in ops.shared_contributions(docs, "Ann", "Lee").collect()}
    assert got == {"Knots": [("Ann", "Lee", None)] * 3}
    winners = [tuple(r) for r in ops.multi_award_winners(docs, 2001, 2).collect()]
    assert winners == [("Bo", "Kim", 2)]
    extremes = ops.id_extremes(docs).first()
    assert extremes.min_id.num == 1 and extremes.max_id.kind == 2


def test_duplicate_insert_fails(docs):
    with pytest.raises(ValueError):
        ops.insert_docs(docs, docs.limit(1))


def test_json_array_files_read_back(spark, docs, tmp_dir):
    rows = [json.loads(v) for v in json_docs.document_messages(docs).toPandas()["value"]]
    path = os.path.join(tmp_dir, "docs.json")
    with open(path, "w") as fh:
        json.dump(rows, fh, indent=2)
    back = json_docs.read_json_documents(
        spark, path, ops.BIO_SCHEMA, multi_line=True).drop("id", "comments")
    assert_same_rows(back.collect(), docs.drop("id", "comments").collect())


# Payloads below are made up for the test, including the broken ones.
FEED = [
    (1, b'{"name": {"first": "A", "last": "B"}, "birth": "1950-03-01T23:00:00Z", '
        b'"awards": [{"award": "x", "by": "o", "year": 1999}, {"award": "y", "by": "o", "year": " 2004"}]}'),
    (2, b"{'name': {'first': 'C', 'last': 'D'}, 'contribs': []}"),
    (3, b"{'name': {'first': 'C', 'last': 'D', 'aka': None}}"),
    (4, b'{"name": {"first": "E"'),
    (5, b""),
]


def test_insert_feed_bios_counts(spark, sf001):
    out = documents.insert_feed_bios(spark, sf001)
    bios = spark.read.parquet(sf001 + "/bios.parquet").count()
    valid = documents.parse_bio_messages(spark, sf001).count()
    assert out.count() == bios + valid
    assert out.select("id").distinct().count() == bios + valid


def test_published_messages_parse_back(spark, sf001):
    bios = spark.read.parquet(sf001 + "/bios.parquet")
    msgs = documents.publish_bios(spark, sf001).collect()
    assert len(msgs) == bios.count()
    by_id = {tuple(r.id): r for r in bios.collect()}
    for m in msgs[:200]:
        doc = json.loads(m.value)
        src = by_id[tuple(m.id)]
        assert doc["name"] == {k: v for k, v in src.name.asDict().items() if v is not None}
        assert ("contribs" in doc) == (src.contribs is not None)
        if src.birth is not None:
            got = dt.datetime.fromisoformat(doc["birth"].replace("Z", "+00:00"))
            assert got.replace(tzinfo=None) == src.birth


def test_update_ones_equals_steps_in_order(docs):
    value = F.array(F.lit("note")).cast("array<string>")
    one_pass = ops.update_ones(docs, [
        (ops.name_is("Ann", "Lee"), "contribs", ops.appended("x")),
        (ops.name_is("Ann", "Lee"), "comments", ops.replaced(value)),
        (ops.name_is("Bo", "Kim"), "contribs", ops.appended("y")),
        (ops.name_is("No", "One"), "contribs", ops.appended("z")),
    ])
    steps = ops.push_contrib(docs, "Ann", "Lee", "x")
    steps = ops.set_comments(steps, "Ann", "Lee", ["note"])
    steps = ops.push_contrib(steps, "Bo", "Kim", "y")
    assert_same_rows(one_pass.collect(), steps.collect())
