"""From raw documents to shards for training: the stages, in order, and a function that runs them all.

Each stage takes the session, the documents that the stage before has kept, and
the folder of the tables.  Its result is written and read again before the next
one starts, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import leaks_of
from ledgerlens.llm.language import UNKNOWN, language_of, learn_profiles
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.sharding import even_tree, shard_in_order
from ledgerlens.session import materialize, table_path

#: Texts of at least so many characters that are less like every known language than this are noise.
LEAST_LIKENESS, JUDGED_CHARACTERS = 0.05, 50
SHARDS = 40


def _with(docs: DataFrame, **found) -> DataFrame:
    """Whole rows as ``row`` beside new columns, so that no names clash."""
    return docs.select(F.expr("struct(*)").alias("row"), *(column.alias(name) for name, column in found.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or unlike any language of the corpus; fill in languages that are null.

    A text of a few words shares few n-grams with any language, so short ones stay if they have a letter.
    """
    found = _with(docs, found=language_of(F.col("text"), learn_profiles(docs), spark))
    like = (F.col("found.score") >= LEAST_LIKENESS) | (F.char_length("row.text") < JUDGED_CHARACTERS)
    kept = found.where((F.col("found.language") != UNKNOWN) & like)
    return kept.select("row.*", F.col("found.language").alias("_found")).withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80% of its five-word runs.

    Rows are told apart by doc_id and text together, so different texts that share a doc_id, or lack one, are judged
    each by itself.  Of rows equal in both, one stays.
    """
    keyed = _with(docs, key=F.xxhash64("doc_id", "text"))
    judged = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    groups = materialize(judged.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("group")), "groups")
    ids = keyed.select("key", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key").alias("first"))
    first = groups.join(ids, F.col("key") == groups["doc_id"]).groupBy("group").agg(F.min_by(F.struct("key", "rows"), "first").alias("kept"))
    kept = materialize(first.select("kept.*"), "kept")
    stay = lambda keys: keyed.join(keys.select("key").hint("shuffle_hash"), "key", "left_semi")
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return stay(kept).select("row.*")
    return stay(kept.where("rows = 1")).union(stay(repeated).dropDuplicates(["key"])).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _with(docs, leaks=leaks_of(docs, items)).where(F.size("leaks") == 0).select("row.*")


def order_by_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in the order of a mixture that holds the sources' target weights from start to end."""
    places = mix_sources(docs.select("doc_id", "source")).groupBy("doc_id").agg(F.min("position").alias("position"))
    placed = _with(docs, doc_id=F.col("doc_id")).join(places.hint("shuffle_hash"), "doc_id", "left")
    return placed.repartitionByRange("position").sortWithinPartitions("position").select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard and a slot there; the slots of each shard follow the mixture."""
    rows = docs.drop("shard", "slot").select("doc_id", "source", F.expr("struct(*)").alias("whole"))
    placed = mix_sources(rows).select("doc_id", "whole", "position")
    return shard_in_order(placed, even_tree(SHARDS), "position").select("whole.*", "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", order_by_mixture),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
