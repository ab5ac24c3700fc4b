"""Chat training rows from tool calls: linked with their results, ordered, checked and written as JSON.

Everything here is DataFrame work.  Calls and results meet in a hash join on
conversation and call id.  Calls that use other calls' results come after them.
Arguments are checked against the tool's schema, and each linked call becomes one
JSON text with sorted keys and no spaces, so equal calls have equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Variant types that a schema's type name accepts.
TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"], "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"]}


def order_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` for each of ``calls`` (conv_id, call_id, needs).

    ``needs`` lists the calls of the same conversation whose results a call uses.  Calls that need nothing known have
    level 0, others one more than the highest they need.  Calls in or behind a circle have no level.  There is a round
    of joins for each level, each written to the shared folder.
    """
    calls = calls.select("conv_id", "call_id", "needs").dropna(subset=["conv_id", "call_id"]).dropDuplicates(["conv_id", "call_id"])
    needs = calls.select("conv_id", "call_id", F.explode(F.array_distinct("needs")).alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    links = materialize(needs.join(known, ["conv_id", "need"], "left_semi"), "call-links")
    done = materialize(calls.join(links, ["conv_id", "call_id"], "left_anti").select("conv_id", "call_id", F.lit(0).alias("level")), "call-levels")
    levels, last, level = done, done, 0
    open_links = links
    while not last.isEmpty():
        level += 1
        open_links = materialize(open_links.join(last.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"), "call-links")
        waiting = links.select("conv_id", "call_id").distinct().join(open_links, ["conv_id", "call_id"], "left_anti")
        last = materialize(waiting.join(levels, ["conv_id", "call_id"], "left_anti").withColumn("level", F.lit(level)), "call-levels")
        levels = levels.union(last)
    return levels


def schema_faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (a variant), in words; an empty array if nothing is.

    ``parameters`` is an array of structs of name, type and required.  Unknown tools (null ``parameters``), arguments
    that are no JSON object, missing or null required ones, wrong types and unknown names are faults.
    """
    given = F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments).cast("map<string,variant>")
    accepted = F.create_map(*(x for name, kinds in TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))))

    def fault(parameter: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(F.try_element_at(given, parameter["name"])), "^[A-Z]*", 0)
        absent = kind.isNull() | (kind == "VOID")
        fits = F.coalesce(F.array_contains(F.try_element_at(accepted, parameter["type"]), kind), F.lit(False))
        return F.when(absent & parameter["required"], F.concat(F.lit("missing "), parameter["name"])).when(~absent & ~fits, F.concat(parameter["name"], F.lit(" is no "), parameter["type"]))

    names = F.transform(parameters, lambda p: p["name"])
    unknown = F.transform(F.array_except(F.map_keys(given), names), lambda name: F.concat(F.lit("unknown "), name))
    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.concat(F.array_compact(F.transform(parameters, fault)), unknown))
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each tool call in ``messages``: its place, faults and canonical JSON.

    ``messages`` has conv_id, turn, text, ``calls`` (array of id, name, arguments as JSON text, needs) and
    ``result_of`` (the id of the call that a tool message answers).  ``tools`` has name and parameters.

    Within a conversation, ``level``, ``turn`` and ``place`` give an order in which every call follows those it needs.
    Repeated messages count once.  Of several calls with one id the first counts, and of several results too.
    A call without a result has a null result in its JSON, and the fault "no result".  A call in a circle has a null
    level and a fault.  Calls without a conversation or id are left out, since nothing can answer them.
    """
    each = messages.where("conv_id is not null").select("conv_id", "turn", F.posexplode("calls").alias("place", "call")).select("conv_id", "turn", "place", "call.*")
    first = F.min_by(F.struct("turn", "place", "name", "arguments", "needs"), F.struct("turn", "place", "name", "arguments"))
    calls = materialize(each.where("id is not null").groupBy("conv_id", F.col("id").alias("call_id")).agg(first.alias("c")).select("conv_id", "call_id", "c.*"), "calls")
    answers = messages.where("result_of is not null").groupBy("conv_id", F.col("result_of").alias("call_id"))
    answers = answers.agg(F.min_by(F.struct("turn", "text"), F.struct("turn", "text")).alias("answer"))

    joined = calls.join(answers.hint("shuffle_hash"), ["conv_id", "call_id"], "left").join(order_calls(calls), ["conv_id", "call_id"], "left")
    schemas = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    joined = joined.join(schemas, "name", "left").withColumn("given", F.try_parse_json("arguments"))
    early = F.when(F.col("answer.turn") < F.col("turn"), F.lit("result before call"))
    order = [F.when(F.col("answer").isNull(), F.lit("no result")), early, F.when(F.col("level").isNull(), F.lit("needs itself"))]
    faults = F.concat(schema_faults(F.col("given"), F.col("parameters")), F.array_compact(F.array(*order)))
    # Variants keep the keys of objects in order, at every depth.
    whole = F.struct(F.coalesce("given", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.text").alias("result"))
    return joined.select("conv_id", "call_id", "level", "turn", "place", "name", F.to_json(whole, {"ignoreNullFields": "false"}).alias("json"), faults.alias("faults"), (F.size(faults) == 0).alias("valid"))
