"""Language, quality and toxicity models: held-out accuracy, and odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.language import language_of, learn_profiles
from ledgerlens.llm.quality_model import fit_quality, quality_of
from ledgerlens.llm.queries import document_languages, document_quality, document_toxicity
from ledgerlens.llm.toxicity import fit_toxicity, toxicity_of

DOCS = "doc_id long, text string, lang string, source string"
ODD = [(5, "A.", "en", "a"), (6, "ok", "en", "a"), (7, "ß", None, "a"), (1, None, "xx", None), (2, "", None, "a"), (3, " \n\t", "en", "a"), (4, "123 !?", "en", "a"), (4, "word " * 60_000, "en", "a")]


def _area(wanted, scores):
    ranks = scores.rank()
    good = wanted.sum()
    return (ranks[wanted == 1].sum() - good * (good + 1) / 2) / (good * (len(wanted) - good))


def test_languages_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


@pytest.mark.parametrize(("job", "label", "least"), [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.85)])
def test_labels_are_predicted(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = job(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    found = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert _area(found[label], found["score"]) > least


def test_toxic_words_are_learned_from_unlabelled_text(spark):
    # Made-up texts: every fifth holds an invented insult, and half of those are confirmed.
    rows = [(i, f"the {i % 7} birds sing over hill {i % 11}" + (" you grumblefink" if i % 5 == 0 else ""), "en", "a") for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_toxicity(docs, docs.where("doc_id % 10 = 0"), prior=0.2)
    scored = docs.select("doc_id", toxicity_of(F.col("text"), model, spark).alias("score")).toPandas()
    toxic = scored["doc_id"] % 5 == 0
    assert scored[toxic]["score"].min() > 0.7
    assert scored[~toxic]["score"].max() < 0.5


def test_most_toxic_texts_of_all_languages_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert found[found["toxic"] == 1]["predicted"].mean() > 0.8
    assert found[found["predicted"] == 1]["toxic"].mean() > 0.9


@pytest.mark.parametrize("rows", [ODD, []])
def test_odd_texts_get_a_result(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = docs.select(
        "doc_id",
        "text",
        language_of(F.col("text"), learn_profiles(docs), spark).alias("language"),
        quality_of(F.col("text"), fit_quality(docs, labels), spark).alias("quality"),
        toxicity_of(F.col("text"), fit_toxicity(docs, labels.limit(0), 0.1), spark).alias("toxicity"),
    ).collect()
    assert len(found) == len(rows)
    for row in found:
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.language.language == "und") is not letters
        assert 0 <= row.quality <= 1
        assert row.toxicity == pytest.approx(0.1)
