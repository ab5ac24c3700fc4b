"""Shards, mixtures and quality rules."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mix_sources, schedule
from ledgerlens.llm.quality_rules import judge_quality, measures_of
from ledgerlens.llm.sharding import Shard, even_tree, grown, shard_documents, shard_of

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_one_more_shard_takes_rows_only_into_itself(spark):
    tree = even_tree(11)
    shards = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), grown(tree)).alias("new")).toPandas()
    moved = shards[shards["old"] != shards["new"]]
    assert set(moved["new"]) == {11}
    assert 20_000 / 12 * 0.8 < len(moved) < 20_000 / 12 * 1.2
    assert shards["old"].value_counts().between(1500, 2150).all()


def test_a_changed_weight_moves_rows_only_to_or_from_its_rack(spark):
    tree = even_tree(16)
    heavier = [shard._replace(weight=3.0) if shard.shard == 0 else shard for shard in tree]
    rows = spark.range(5000).select(shard_of(F.col("id"), tree).alias("old"), shard_of(F.col("id"), heavier).alias("new"))
    moved = rows.where("old <> new").toPandas()
    assert len(moved)
    # Shards 0 to 7 are the region of shard 0; nothing moves between others.
    assert (moved["new"] < 8).all()
    with pytest.raises(ValueError, match="weight above 0"):
        shard_of(F.col("id"), [Shard(0, 0, 0, 0.0)])


def test_slots_are_gapless(spark):
    docs = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (7, 4), *((k, k) for k in range(100, 900))], "doc_id long, slot int")
    found = shard_documents(docs, even_tree(5)).toPandas()
    assert len(found) == 804
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert shard_documents(docs.limit(0), even_tree(5)).count() == 0


def _deviation(blocks, weights):
    """The largest distance of any source, until it ends, from its target share of the slots."""
    total, placed, worst = sum(weights.values()), dict.fromkeys(blocks, 0), 0.0
    for slot in schedule(blocks, weights):
        assert slot.release <= slot.slot < slot.deadline
        assert slot.block == placed[slot.source]
        worst = max(worst, abs(placed[slot.source] - slot.slot * weights[slot.source] / total))
        placed[slot.source] += 1
        worst = max(worst, abs(placed[slot.source] - (slot.slot + 1) * weights[slot.source] / total))
    assert placed == blocks
    return worst


def test_every_source_stays_within_a_block_of_its_target():
    weights = {"a": 5.0, "b": 1.0, None: 2.5, "c": 0.0014 * 8.5}
    assert _deviation({"a": 9000, "b": 1900, None: 4000, "c": 21}, weights) < 1
    # Many sources, each with a weight of its own.
    many = {f"s{k}": 1.0 + k % 97 + k / 5000 for k in range(5000)}
    assert _deviation({name: int(weight) for name, weight in many.items()}, many) < 1


def test_sources_without_weight_come_last():
    plan = schedule({"a": 3, "b": 2, "gone": 2, None: 1}, {"a": 2.0, "b": 1.0, "gone": 0.0})
    assert [slot.source for slot in plan[-3:]] == [None, "gone", "gone"]
    assert len({slot.slot for slot in plan}) == 8
    assert schedule({}, {}) == []


def test_all_rows_get_a_place_of_their_own(spark):
    rows = [(k, ["a", "b", None][min(k % 10, 2)], "x") for k in range(3000)] + [(5, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, block string")
    found = mix_sources(docs, block_rows=8).toPandas()
    assert len(found) == 3001
    assert found["position"].is_unique
    left_out = mix_sources(docs, {"a": 1.0}, block_rows=8).toPandas()
    assert len(left_out) == 3001
    assert left_out[left_out["source"] == "a"]["position"].max() < left_out[left_out["source"] != "a"]["position"].min()
    assert left_out["position"].is_unique
    # Larger blocks keep the schedule short.
    assert mix_sources(docs, most_blocks=10).toPandas()["position"].is_unique
    assert mix_sources(docs.limit(0)).count() == 0


def _measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    repeated = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_counts(spark):
    texts = [None, "", "\n\n", "a", "a b c a b c", "x x x x", "é à\né à\n \n#tag <b>", "one\ttwo\x0bthree four", "l\nl\nl l", "a b c\n" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", measures_of(F.col("text")).alias("m"))
    for row in docs.collect():
        assert tuple(row.m)[:5] == _measures(texts[row.id])


def test_limits_follow_the_source(spark):
    # Made-up texts: symbols are usual in one source and odd in the other.
    plain = lambda k: " ".join(f"word{k * 60 + i}" for i in range(60))
    rows = [(k, plain(k) + (" ####" * 20 if k % 2 or k == 0 else ""), "en", "code" if k % 2 else "news") for k in range(600)]
    rows += [(1000, None, None, None), (1001, plain(9000), None, None), (1001, "short", "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = judge_quality(docs).toPandas()
    assert len(found) == len(rows)
    assert set(found[~found["kept"]]["doc_id"]) == {0, 1000, 1001}
    assert judge_quality(docs.limit(0)).count() == 0
