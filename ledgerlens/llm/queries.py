"""Corpus jobs over whole tables: each takes a session and the folder of the tables.

Models learn from some rows and leave out a fixed share of them, told by a
checksum of doc_id, so results on the rest show how good they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import leaks_of
from ledgerlens.llm.language import language_of, learn_profiles
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.quality_model import fit_quality, quality_of
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.sharding import even_tree, grown, shard_documents, shard_of
from ledgerlens.llm.toxicity import fit_toxicity, toxicity_of
from ledgerlens.llm.vector_search import top_products
from ledgerlens.session import table_path

SHARDS = 40


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs, held_out = _documents(spark, sf_dir), _held_out(4, 2)
    found = language_of(F.col("text"), learn_profiles(docs.where(~held_out)), spark)
    rows = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is good, learned from four fifths of the labels."""
    docs, held_out = _documents(spark, sf_dir), _held_out(5, 0)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), fit_quality(docs, labels), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 85% of their three-word runs are the same."""
    return near_duplicates(_documents(spark, sf_dir), width=3, percent=85)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of the confirmed ones and unlabelled text."""
    docs, held_out = _documents(spark, sf_dir), _held_out(3, 1)
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.where(~held_out), labels.where("toxic = 1"), prior)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A shard for every document, its place there, and the shard it would have if there were one more."""
    tree, text = even_tree(SHARDS), F.coalesce("text", F.lit(""))
    docs = _documents(spark, sf_dir).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shard_documents(docs, tree)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether they are usual for its language and source."""
    return judge_quality(_documents(spark, sf_dir))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a mixture where large sources weigh as the square root of their size."""
    return mix_sources(_documents(spark, sf_dir).select("doc_id", "source"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    docs = _documents(spark, sf_dir)
    found = leaks_of(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return docs.select("doc_id", found.alias("leaks")).select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every 50th vector, in steps of 1/256."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    number = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(number(x)) < float("inf"), F.lit(False)))
    steps = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * number(x))))
    return top_products(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)
