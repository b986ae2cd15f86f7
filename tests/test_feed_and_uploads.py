"""Current people, field reports and upload summaries against plain Python."""

import json
import random

import pytest
from pyspark.sql import functions as F
from tarn.operators.json_fields import field_report
from tarn.plans import documents, ingest
from tarn.streaming import io
from tests.compare import assert_matches_sql


def test_batches_follow_the_order_of_rows(spark, tmp_path):
    rows = spark.range(0, 95).select(F.col("id").alias("at")).orderBy(F.rand(4))
    io.write_ordered_segments(rows, "at", 20, str(tmp_path / "segments"))
    batches = []
    stream = io.read_file_stream(spark, str(tmp_path / "segments"), rows.schema, max_files_per_trigger=1)
    io.run_until_drained(stream.writeStream.foreachBatch(lambda df, _: batches.append([r[0] for r in df.collect()]))
                         .option("checkpointLocation", str(tmp_path / "checkpoint")))
    assert all(len(b) <= 20 for b in batches) and [x for b in batches for x in sorted(b)] == list(range(95))


def fields_by_hand(documents):
    """Types and frequencies by walking every document."""
    kinds, seen = {}, {}

    def walk(value, path, doc):
        name = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number", type(None): None}[type(value)]
        kinds.setdefault(path, set()).add(name)
        if name:
            seen.setdefault(path, set()).add(doc)
        for key, inner in value.items() if name == "object" else ():
            walk(inner, f"{path}.{key}" if path else key, doc)
        for inner in value if name == "array" else ():
            walk(inner, f"{path}[]", doc)

    for i, doc in enumerate(documents):
        walk(doc, "", i)
    merged = {}
    for path, found in kinds.items():
        found = found - {None}
        merged[path] = None if not found else found.pop() if len(found) == 1 else "number" if found == {"integer", "number"} else "string"
    mixed = [p for p, found in kinds.items() if len(found - {None}) > 1]
    below = lambda path: any(path.startswith((f"{m}.", f"{m}[]")) for m in mixed)
    return {(p, kind, len(seen.get(p, ()))) for p, kind in merged.items() if p and not below(p)}


def test_field_report_of_unknown_documents(spark, tmp_path):
    # Made-up documents without a common layout.
    docs = [{"a": 1, "b": [1, 2.5], "c": None, "d": {"x y": 1, "f": True}, "g": [], "m": {"k": 1}, "n": 1.0, "big": 12345678901234567890123},
            {"a": 2, "b": [1], "g": [{"z": 1}, {"z": None, "q": "s"}], "m": 5, "n": 1, "e": 1e300, "OBJECT<": {}, "never": [], "nulls": [None]},
            {"a": "x", "h": {"i": None}, "b": None, "deep": [[[{"x": 1}], []], [[{"x": "1"}]]]}, {}]
    expected = fields_by_hand(docs)
    found = field_report(spark.createDataFrame([(json.dumps(d),) for d in docs], "text string"))
    assert {tuple(r) for r in found.collect()} == expected
    (tmp_path / "docs.jsonl").write_text("\n".join(map(json.dumps, docs)) + "\n\nnot json\n")
    assert {tuple(r) for r in documents.json_lines_field_report(spark, str(tmp_path / "docs.jsonl")).collect()} == expected
    assert field_report(spark.createDataFrame([], "text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_upload_summary_matches_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(ingest.upload_customer_summary(spark, data_dir), ingest.UPLOAD_CUSTOMER_SUMMARY_SQL, data_dir)


def test_upload_job_from_a_folder(spark, tmp_path):
    # Made-up uploads: a later file and a later line replace a customer; bad lines are set aside.
    uploads = tmp_path / "in"
    uploads.mkdir()
    (uploads / "customers_1.csv").write_text("1,Ann,30,f,1,10.5\n2,Bo,40,m,2,20\n2,Bo B,40,m,2,21\nbad line\n")
    (uploads / "customers_2.csv").write_text("1,Anna,31,f,1,11\n3,Cy,x,m,1,1\n")
    (uploads / "transactions_1.csv").write_text("1,1,5.5,2,abc\n2,1,4.5,1,abc\n2,9,1,7,abc\n3,1,oops,1,abc\n")
    (uploads / "notes.txt").write_text("1,2,3,4,5\n")
    ingest.upload_summary_job(spark, str(uploads), str(tmp_path / "out"), str(tmp_path / "bad"))
    lines = [line for part in sorted((tmp_path / "out").glob("part-*")) for line in part.read_text().splitlines()]
    assert lines == ["1\tAnna\t11.0\t2\t10.0\t1", "2\tBo B\t21.0\t0\t0.0\t", "9\t\t\t1\t1.0\t7"]
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert {(r["file_name"], r["line"]) for r in bad} == {
        ("customers_1.csv", "bad line"), ("customers_2.csv", "3,Cy,x,m,1,1"), ("transactions_1.csv", "3,1,oops,1,abc")}
    assert all(r["reason"] for r in bad)
