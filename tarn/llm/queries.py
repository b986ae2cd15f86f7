"""The text operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document,
page or query vector.  Results are digests (counts, spans, checksums) small
enough to compare and store; the operators themselves return texts and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm import (manifest, mixing, near_dedup, packing, repeat_removal, secret_scan, suffix_dedup, text_quality,
                      token_files, url_filter, vector_search, whitening)
from tarn.llm.url_filter import Rule
from tarn.llm.words import vocabulary_path
from tarn.session import scratch_path
from tarn.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"

#: Sections of the crawl that were reviewed by hand.
URL_RULES = (
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
)


def source_weight(*weights: float) -> Column:
    """Weights dealt to the sources in turn, by their rank."""
    return F.get(F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights)).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 in turn takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), source_weight(1, 2, 3))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from token files."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, vocabulary_path(VOCABULARY), end_id=2)
    return token_files.token_checksums(spark, path)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product of scaled whole components, of every 50th vector."""
    x = F.col("embedding")
    finite = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    scaled = F.when(finite, F.transform(x, lambda v: F.floor(256 * v.cast("double"))))
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled.alias("embedding"))
    return vector_search.top_k_search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_path(VOCABULARY), end_id=1)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, checksum and spans of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.filter("secrets", lambda x: x["kind"].isin(*secret_scan.CERTAIN))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in secret_scan.CERTAIN],
        F.sha2(secret_scan.spans_text(certain), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and checksum of every document without passages of 50 words that an earlier one has."""
    cleaned = repeat_removal.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte counts and checksum of every document without strings of 200 bytes that start twice or more."""
    cleaned = suffix_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    judged = text_quality.clean_lines(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof of membership in the dataset, and whether it still
    holds where a seventh of the documents claims one character more."""
    docs = read_table(spark, data_dir, "documents")

    def hashed(n_chars: Column) -> Column:
        return manifest.record_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = F.when(altered, hashed(F.col("n_chars").cast("bigint") + 1))
    proofs = manifest.dataset_manifest(docs, hashed(F.col("n_chars")), "lang", "doc_id", item=claimed)
    folded = manifest.fold_proof(F.coalesce("item", "leaf"), F.col("proof"))
    return (proofs.withColumn("folded_root", folded)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.proof_text(F.col("proof")), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every vector, one row for each."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    columns = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.variances]).cast("array<double>")
    return (whitening.whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
                    F.col("deviation").cast("bigint").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
