"""Whole jobs: they read a data folder and write their outputs."""

import glob
import json
import os

from pyspark.sql import functions as F

from tarn.plans import customers, documents, graph, ingest, spatial, trees
from tests.compare import assert_same_rows


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as fh:
            out += fh.read().splitlines()
    return out


def test_sorted_tab_separated_reports(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "ages")
    customers.customers_in_age_range_report(spark, sf001, out)
    rows = [tuple(map(int, line.split("\t"))) for line in _lines(out)]
    assert rows == sorted(rows) and all(20 <= a <= 50 for _, a in rows)
    assert len(rows) == customers.customers_in_age_range(spark, sf001).count()


def test_age_gender_report_reads_its_intermediate(spark, sf001, tmp_dir):
    profile, out = os.path.join(tmp_dir, "profile"), os.path.join(tmp_dir, "report")
    customers.age_gender_report(spark, sf001, profile, out)
    written = spark.read.parquet(profile)
    assert_same_rows(written.drop("num_totals", "is_customer").collect(), customers.customer_spend_profile(spark, sf001).collect())
    known = spark.read.parquet(sf001 + "/customers.parquet").select("id").distinct()
    assert written.where("is_customer").count() == known.count()
    assert len(_lines(out)) == customers.age_gender_stats(spark, sf001).count()


def test_dedupe_reports_dropped_rows(spark, odd, tmp_dir):
    dropped = customers.dedupe_customers_job(spark, odd, os.path.join(tmp_dir, "clean"))
    raw = spark.read.parquet(odd + "/customers.parquet")
    assert dropped == raw.count() - raw.select("id").distinct().count()


def test_ingest_job_splits_valid_and_quarantine(spark, odd, tmp_dir):
    good, bad = os.path.join(tmp_dir, "good"), os.path.join(tmp_dir, "bad")
    ingest.ingest_job(spark, odd, "transactions", good, bad)
    selected = (spark.read.parquet(odd + "/landing_lines.parquet")
                .where(F.col("file_name").contains("transactions") & F.col("file_name").endswith(".csv")))
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == selected.count()
    assert spark.read.parquet(bad).where(F.col("reason").isNull()).count() == 0


def test_outlier_job_replaces_output(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "outliers")
    points = sf001 + "/points.parquet"
    spatial.distance_outliers_job(spark, points, out, r=25, k=2)
    first = sorted(_lines(out))
    spatial.distance_outliers_job(spark, points, out, r=25, k=2)
    assert sorted(_lines(out)) == first and first


def test_window_job_and_density_report(spark, sf001, tmp_dir):
    pairs = os.path.join(tmp_dir, "pairs")
    spatial.spatial_join_window_job(spark, sf001 + "/points.parquet", sf001 + "/rectangles.parquet",
                                    pairs, (1000, 1000, 9000, 9000))
    assert all(1000 <= int(line.split("\t")[5]) <= 9000 for line in _lines(pairs))
    top, nbrs = os.path.join(tmp_dir, "top"), os.path.join(tmp_dir, "nbrs")
    spatial.density_report(spark, sf001, top, nbrs)
    assert len(_lines(top)) == 50 and 150 <= len(_lines(nbrs)) <= 400


def test_collection_versions_and_messages(spark, sf001, tmp_dir):
    out = os.path.join(tmp_dir, "v2")
    documents.bio_collection_updates_job(spark, sf001, out)
    assert spark.read.parquet(out).count() == spark.read.parquet(sf001 + "/bios.parquet").count()
    msgs = os.path.join(tmp_dir, "msgs")
    documents.publish_bios_job(spark, sf001, "text", msgs)
    values = _lines(msgs)
    assert len(values) == spark.read.parquet(sf001 + "/bios.parquet").count()
    assert all("name" in json.loads(v) for v in values)
    good, bad = os.path.join(tmp_dir, "parsed"), os.path.join(tmp_dir, "rejected")
    documents.parse_bio_messages_job(spark, sf001, good, bad)
    feed = spark.read.parquet(sf001 + "/bio_feed.parquet").count()
    assert spark.read.parquet(good).count() + spark.read.parquet(bad).count() == feed


def test_tree_jobs(spark, sf001, tmp_dir):
    counts = trees.integrity_counts_job(spark, sf001, os.path.join(tmp_dir, "integrity"))
    assert set(counts) <= {"cycle", "dangling", "detached"}
    assert sum(counts.values()) == trees.tree_integrity_report(spark, sf001).count()
    kids = os.path.join(tmp_dir, "children")
    trees.parent_to_child_links_job(spark, sf001, kids)
    assert spark.read.parquet(kids).count() == spark.read.parquet(sf001 + "/category_parents.parquet").count()
    skipped = {r.kind: r.lines for r in graph.skipped_edge_lines(spark, sf001).collect()}
    assert set(skipped) <= {"blank", "comment", "one field"} and skipped.get("comment", 0) >= 2
