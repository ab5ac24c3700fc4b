"""Benchmark leaks, licences and tool calls."""

import json
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import common_words, leaks_of
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.tool_calls import link_tool_calls


def test_leaks_are_found_also_when_rephrased(spark):
    rng = random.Random(4)
    words = [f"term{k}" for k in range(5000)]
    text = lambda size: " ".join(rng.choices(words, k=size))
    items = [(k, f"{text(30)}. {text(6)}.") for k in range(30)]
    changed = items[3][1].split()
    for k in (2, 9, 16, 23):
        changed[k] = "other"
    docs = [(k, text(300)) for k in range(200)]
    docs += [(1000, f"{text(500)} {items[0][1].upper()} {text(500)}"), (1001, " ".join(changed)), (1002, items[5][1][:40]), (1003, None), (1004, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (90, None), (91, "")], "item_id long, text string")
    found = table.select("doc_id", leaks_of(table, bench).alias("leaks")).select("doc_id", F.inline("leaks")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1000, 0), (1001, 3)}
    assert table.select(leaks_of(table, bench.limit(0)).alias("leaks")).where("size(leaks) > 0").count() == 0
    assert table.limit(0).select(leaks_of(table.limit(0), bench).alias("leaks")).count() == 0


def test_widely_copied_passages_are_found(spark):
    rng = random.Random(6)
    words = [f"term{k}" for k in range(5000)]
    text = lambda size: " ".join(rng.choices(words, k=size))
    items = [(k, f"{text(20)}. {text(4)}.") for k in range(40)]
    docs = [(k, f"{text(60)} {items[0][1]} {text(60)}" if k < 40 else text(150)) for k in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = table.select("doc_id", leaks_of(table, bench).alias("leaks")).select("doc_id", F.inline("leaks")).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(k, 0) for k in range(40)}


def test_passages_of_plain_words_are_found(spark):
    rng = random.Random(8)
    plain = [f"plain{k}" for k in range(40)]
    text = lambda size: " ".join(rng.choices(plain, k=size))
    items = [(0, f"{text(9)}. {text(2)}."), (1, f"{text(8)} seldom. {text(2)}."), (2, f"{text(6)} hardly ever {text(3)}."), (3, f"one two three {text(9)}.")]
    changed = items[3][1].replace("two", "other")
    docs = [(k, text(100)) for k in range(300)] + [(1000 + k, f"{text(70)} {item} {text(70)}") for k, (_, item) in enumerate(items)] + [(1004, changed)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = table.select("doc_id", leaks_of(table, bench).alias("leaks")).select("doc_id", F.inline("leaks")).where("overlap > 0.9").collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(1000, 0), (1001, 1), (1002, 2), (1003, 3), (1004, 3)}


def test_common_words_keep_their_order():
    assert common_words(np.array([1, 2, 3, 4]), np.array([2, 1, 3, 9, 4, 1])) == 3
    assert common_words(np.array([1, 1, 1]), np.array([1])) == 1
    assert common_words(np.array([], int), np.array([1])) == 0


def test_licences_come_from_the_nearest_folder_above(spark):
    files = [
        (1, "p/LICENSE", "Released under the MIT License."),
        (2, "p/sub/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        (3, "p/sub/deep/a.txt", "plain words"),
        (4, "p/b.txt", None),
        (5, "p/sub/c.txt", "first line\nThis work is licensed under the GNU General Public License, version 3.\nlast line"),
        (6, "other/d.txt", "the license of this text is unknown to us, we think"),
        (7, None, ""),
        (8, "p/sub/deep/LICENSE", "nothing known"),
    ]
    table = spark.createDataFrame(files, "doc_id long, path string, text string")
    found = {row.doc_id: (row.license, row.licensed_by) for row in scan_licenses(table).collect()}
    apache = ("Apache-2.0", "p/sub/COPYING.txt")
    assert found == {
        1: ("MIT", "p/LICENSE"), 2: apache, 3: apache, 4: ("MIT", "p/LICENSE"),
        5: ("GPL-3.0", "p/sub/c.txt"), 6: (None, None), 7: (None, None), 8: apache,
    }
    assert scan_licenses(table.limit(0)).count() == 0


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda key, arguments, needs=(), name="find": (key, name, arguments, list(needs))
    # Made-up messages.
    messages = [
        (1, 1, None, [call("b", '{"n": 2, "q": {"z": 1, "a": 2}}', ["a"]), call("a", '{"q":{}}')], None),
        (1, 2, "found b", None, "b"),
        (1, 2, "found a", None, "a"),
        (1, 2, "found a", None, "a"),
        (1, 3, None, [call("x", '{"q": {}}', ["y"]), call("y", '{"q": {}}', ["x"])], None),
        (2, 1, None, [call("a", '{"n": "two", "w": 1}'), call("c", "no json"), call("d", "{}", name="gone"), call(None, "{}")], None),
        (None, 1, None, [call("a", "{}")], None),
    ]
    kind = "conv_id long, turn int, text string, calls array<struct<id:string,name:string,arguments:string,needs:array<string>>>, result_of string"
    table = spark.createDataFrame(messages, kind)
    tools = spark.sql("select 'find' name, array(named_struct('name', 'q', 'type', 'object', 'required', true), named_struct('name', 'n', 'type', 'integer', 'required', false)) parameters")
    found = {(row.conv_id, row.call_id): row for row in link_tool_calls(table, tools).collect()}
    assert {key: row.level for key, row in found.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "x"): None, (1, "y"): None, (2, "a"): 0, (2, "c"): 0, (2, "d"): 0}
    assert found[1, "b"].json == '{"arguments":{"n":2,"q":{"a":2,"z":1}},"id":"b","name":"find","result":"found b"}'
    assert found[1, "b"].valid and found[1, "a"].valid
    assert found[1, "x"].faults == ["no result", "needs itself"]
    assert found[2, "a"].faults == ["missing q", "n is no integer", "unknown w", "no result"]
    assert found[2, "c"].faults == ["arguments are no JSON object", "no result"]
    assert found[2, "d"].faults == ["unknown tool", "no result"]
    assert json.loads(found[2, "c"].json)["result"] is None
    assert link_tool_calls(table.limit(0), tools).count() == 0
