"""The corpus pipeline from raw documents to shards."""

import random

import corpus_pipeline
from ledgerlens.llm.mixing import mix_sources


def test_pipeline_keeps_clean_documents(spark, scratch):
    # Made-up words, other ones in each document.
    words = lambda k: " ".join("".join(random.Random(100 * k + i).choices("abcdefghiklmnoprstu", k=6)) for i in range(80))
    rows = [(k, words(k), "en", f"s{k % 3}", 1, "x") for k in range(100)]
    leak = "completely different benchmark question about rivers and lakes. the answer is forty two"
    rows += [(200, words(1), "en", None, 1, "x"), (201, None, None, "s1", 1, "x"), (202, "", "en", "s1", 1, "x"), (203, f"{words(300)} {leak}", "en", "s1", 1, "x"), (5, words(5), "en", "s2", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, shard string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "row", "shard", "slot"]
    assert sorted(row.doc_id for row in found.select("doc_id").collect()) == list(range(100))


def test_short_texts_with_a_letter_stay(spark, scratch):
    rows = [(k, f"the old house stands near river number {k} and nobody lives there", "en") for k in range(50)]
    rows += [(100, "Erö.", "de"), (101, "ok", "en"), (102, "A.", None), (103, "...", "en"), (104, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, scratch)
    assert sorted(row.doc_id for row in found.collect()) == [*range(50), 100, 101, 102]


def test_different_texts_with_one_id_are_judged_apart(spark, scratch):
    # Made-up texts; ids 1 and 2 stand on several of them.
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(30))
    rows = [(1, text(1)), (1, text(2)), (2, text(2)), (2, text(3)), (3, text(3)), (4, text(4)), (4, text(4)), (None, text(5)), (None, text(6)), (5, text(6)), (6, ""), (7, None), (7, None)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, key string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert found.columns == docs.columns
    kept = sorted(((row.doc_id or 0, row.text or "-") for row in found.collect()))
    assert kept == sorted([(1, text(1)), (1, text(2)), (2, text(3)), (4, text(4)), (0, text(5)), (5, text(6)), (6, "-"), (7, "-")])


def test_stages_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    spark.createDataFrame([(1, "some words")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0


def test_slots_of_every_shard_follow_the_mixture(spark, scratch):
    rows = [(k, f"text {k}", "en", "large" if k % 10 else f"small{k % 3}") for k in range(8000)]
    docs = spark.createDataFrame([*rows, (None, "a", "en", "large"), (None, "b", "en", None)], "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.assign_shards(spark, docs, scratch).toPandas()
    assert len(found) == 8002
    assert found["text"].is_unique
    position = mix_sources(docs).toPandas().set_index("text")["position"]
    for _, shard in found.groupby("shard", sort=False):
        assert list(shard["slot"]) == list(range(len(shard)))
        assert position[shard["text"]].is_monotonic_increasing
    early = found[found["slot"] < 40]
    assert (early["source"] == "large").mean() < 0.75
