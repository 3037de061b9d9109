"""Corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import (archive, codes, infill, labelled, leakage, mixing, passages, privacy, quality, repeats, simhash,
                           toxicity, vectors)
from ordermart.sources.paths import fresh_dir, join

#: Weights of the mix, which sources take in turn.
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
#: Sample setting; a production job passes a secret of its own.
SURROGATE_KEY = "change-me"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(tables_dir, f"{name}.parquet"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its links, its component and whether it stays."""
    found = vectors.near_vectors(read(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages and describes each one as the archive gives it back."""
    path = fresh_dir(spark, "archive")
    archive.write_archive(read(spark, tables_dir, "pages"), path, captured_at="2024-01-01T00:00:00Z")
    return archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                    "refers_to")


def _classified(docs: DataFrame, folds: int, held_out: int, score) -> DataFrame:
    return (docs.select("doc_id", (labelled.fold(F.col("doc_id"), folds) == held_out).alias("held_out"),
                        score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    known = labels.where(labelled.fold(F.col("doc_id"), QUALITY_FOLDS) != QUALITY_HELD_OUT)
    return _classified(docs, QUALITY_FOLDS, QUALITY_HELD_OUT,
                       quality.quality_score(F.col("text"), quality.train(docs, known)))


def toxicity_weights(spark: SparkSession, tables_dir: str) -> toxicity.Weights:
    """Weights learnt from the labels outside the held-out fold."""
    labels = read(spark, tables_dir, "labels")
    return toxicity.train(read(spark, tables_dir, "documents"),
                          labels.where(labelled.fold(F.col("doc_id"), TOXICITY_FOLDS) != TOXICITY_HELD_OUT))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return _classified(read(spark, tables_dir, "documents"), TOXICITY_FOLDS, TOXICITY_HELD_OUT,
                       toxicity.toxicity_score(F.col("text"), toxicity_weights(spark, tables_dir)))


def masked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return privacy.replace_personal_data(read(spark, tables_dir, "documents"), SURROGATE_KEY)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.schedule(docs, F.col("size"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold test items, with the items."""
    return leakage.contaminated(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier place already holds."""
    return passages.drop_repeated_passages(read(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and its component."""
    return (simhash.near_duplicates(read(spark, tables_dir, "documents"))
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fill-in-the-middle form, where the cuts are, and digests of the output and of the text read back from it."""
    filled = infill.fill_in_middle(read(spark, tables_dir, "documents"))
    return filled.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                         F.sha2("text", 256).alias("output_sha256"),
                         F.sha2(infill.restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many bytes repeated strings of 200 bytes cover, in how many runs, and a digest of the rest."""
    return (repeats.remove_repeated_bytes(read(spark, tables_dir, "documents"), length=200)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code and error, its label's total error, and a digest of the codebooks."""
    coded, codebooks = codes.compress(read(spark, tables_dir, "embeddings"))
    digest = sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
