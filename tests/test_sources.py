import os

import pytest

from tarn.operators import documents as docs_ops
from tarn.operators import graph
from tarn.sources import generators, json_docs, lines
from tarn.sources.sinks import write_delimited


def test_generators_ignore_partitioning(spark):
    a = sorted(map(tuple, generators.generate_points(spark, 500, seed=9, partitions=1).collect()))
    b = sorted(map(tuple, generators.generate_points(spark, 500, seed=9, partitions=7).collect()))
    assert a == b and all(1 <= x <= 10000 and 1 <= y <= 10000 for x, y in a)
    r = generators.generate_rectangles(spark, 300, seed=3, partitions=5).collect()
    assert sorted(x.rect_id for x in r) == list(range(1, 301))
    assert all(1 <= x.h <= 20 and 1 <= x.w <= 5 for x in r)


def test_typed_csv_round_trip_and_failfast(spark, tmp_dir):
    df = spark.createDataFrame([(1, " a", 2.5), (2, "b,c", None)], "id long, name string, v double")
    out = os.path.join(tmp_dir, "out")
    write_delimited(df, out, sep=",", order_by=["id"], quote_all=True)
    back = lines.read_typed_csv(spark, out, "id long, name string, v double")
    assert sorted(map(tuple, back.collect())) == [(1, " a", 2.5), (2, "b,c", None)]
    bad = os.path.join(tmp_dir, "bad.csv")
    with open(bad, "w") as fh:
        fh.write("1,x,2.0\nnot-a-number,y,3.0\n")
    with pytest.raises(Exception):
        lines.read_typed_csv(spark, bad, "id long, name string, v double").collect()
    inferred = lines.read_inferred_csv(spark, bad.replace("bad", "bad"), ["a", "b", "c"])
    assert inferred.columns == ["a", "b", "c"]


def test_tagged_lines_route_by_file_name(spark, tmp_dir):
    for name, text in [("customers_1.csv", "1,a\n2,b\n"), ("transactions_1.csv", "9,1\n"),
                       ("notes.txt", "hello\n")]:
        with open(os.path.join(tmp_dir, name), "w") as fh:
            fh.write(text)
    got = lines.read_tagged_lines(spark, [tmp_dir], {"customers": "C", "transactions": "T"})
    assert sorted((r.tag, r.value) for r in got.collect()) == [("C", "1,a"), ("C", "2,b"), ("T", "9,1")]


def test_links_are_ranked_straight_from_a_text_file(spark, tmp_dir):
    path = os.path.join(tmp_dir, "links.txt")
    with open(path, "w") as fh:
        fh.write("# from to\n\na\tb\nb  a\nc a\na b\nlone\n")
    edges = lines.read_edge_list(spark, path)
    assert sorted(map(tuple, edges.collect())) == [("a", "b"), ("a", "b"), ("b", "a"), ("c", "a")]
    ranks = dict(map(tuple, graph.pagerank(edges, iterations=1).collect()))
    assert ranks == pytest.approx({"a": 0.15 + 0.85 * 2, "b": 0.15 + 0.85})


def test_json_lines_with_an_inferred_schema(spark, tmp_dir):
    path = os.path.join(tmp_dir, "docs.jsonl")
    with open(path, "w") as fh:
        fh.write('{"id": 1, "tags": ["x"]}\n{"id": 2, "name": {"first": "Ann"}}\n')
    docs = json_docs.read_json_documents(spark, path).orderBy("id")
    assert docs.schema.simpleString() == "struct<id:bigint,name:struct<first:string>,tags:array<string>>"
    assert [tuple(r) for r in docs.collect()] == [(1, None, ["x"]), (2, ("Ann",), None)]


def test_find_by_key_needs_whole_value(spark):
    rows = [((1, 1, None), (None, "A", "B")), ((1, 2, None), ("x", "A", "B"))]
    df = spark.createDataFrame(rows, "id struct<kind:int,num:bigint,oid:string>, "
                                     "name struct<aka:string,first:string,last:string>")
    got = docs_ops.find_by_key(df, "name", {"first": "A", "last": "B"}).collect()
    assert [r.id.num for r in got] == [1]
    assert docs_ops.doc_with_extreme_id(df, largest=False).first().id.num == 1


def test_generated_centroids_seed_kmeans(spark):
    from tarn.operators import clustering
    seeds = generators.generate_centroids(spark, 5, extent=100, seed=4)
    rows = seeds.collect()
    assert [r.centroid_id for r in sorted(rows)] == [1, 2, 3, 4, 5]
    assert all(float(r.x).is_integer() and 1 <= r.x <= 100 for r in rows)
    points = generators.generate_points(spark, 300, extent=100, seed=5)
    assert clustering.kmeans(points, seeds, 3).count() <= 15


def test_scaled_settings_follow_input_size():
    from tarn.session import scaled_conf
    small = scaled_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scaled_conf(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(128 << 20)
