"""Formats the tool calls of conversations for training.

Calls and their results are joined by identifier, put in an order in which every
call follows the calls whose results it uses, checked against the tools' schemas,
and written as canonical JSON (sorted keys, no blanks). All of it is DataFrame
operations. A row is a call, never a whole conversation, so one very long
conversation is spread like many short ones.

An argument uses another call's result by the text `$call:<identifier>`. Most
conversations use only results of earlier turns. There the turns are a valid order
already, however long a chain of calls is; only the others are put in order by levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.session import staged

KEY = ["conv_id", "call_id"]


def call_levels(needs: DataFrame) -> DataFrame:
    """Topological levels of the calls in `needs` (conv_id, call_id, needed): conv_id, call_id, level.

    A call is one level above the highest call that it needs; calls that need
    nothing are on level 0 and not listed. Calls in or behind a circle have no level.
    There is a round of joins for each level.
    """
    waiting, level, settled = staged(needs, "waiting-calls"), 0, None
    while waiting.limit(1).count():
        callers = waiting.select(*KEY).distinct()
        blocked = staged(waiting.join(callers.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi").select(*KEY).distinct(), "blocked-calls")
        ready = callers.join(blocked, KEY, "left_anti")
        level += 1
        circle = not ready.limit(1).count()
        found = (callers if circle else ready).withColumn("level", F.lit(None if circle else level).cast("int"))
        settled = found if settled is None else settled.unionByName(found)
        if circle:
            break
        waiting = staged(waiting.join(blocked, KEY, "left_semi"), "waiting-calls")
    return waiting.select(*KEY, F.lit(0).alias("level")).limit(0) if settled is None else settled


def needs_out_of_turn(needs: DataFrame) -> DataFrame:
    """The needs of conversations in which some call does not come after all that it needs, by turn and then identifier.

    needs: conv_id, call_id, turn, needed, needed_turn. Returns conv_id, call_id, needed.
    """
    place = lambda turn, call: F.struct(F.col(turn).alias("turn"), F.col(call).alias("call_id"))
    unordered = needs.where(place("needed_turn", "needed") >= place("turn", "call_id")).select("conv_id").distinct()
    return needs.join(unordered, "conv_id", "left_semi").select(*KEY, "needed")


def _kind(value: Column) -> Column:
    """JSON schema type of a variant."""
    name = F.schema_of_variant(value)
    return (F.when(name == "STRING", "string").when(name == "BIGINT", "integer").when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
            .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object").otherwise("number"))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments; parameters is an array of (parameter, type, required), null for an unknown tool."""
    given = F.map_entries(arguments.try_cast("map<string,variant>"))
    names = F.transform(given, lambda g: g["key"])
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.array_contains(names, p["parameter"])), lambda p: F.concat(F.lit("missing "), p["parameter"]))
    known = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.filter(names, lambda n: ~F.array_contains(known, n)), lambda n: F.concat(F.lit("unknown "), n))

    def mistyped(g: Column) -> Column:
        kind = _kind(g["value"])
        return F.exists(parameters, lambda p: (p["parameter"] == g["key"]) & (p["type"] != kind) & ~((p["type"] == "number") & (kind == "integer")))
    wrong = F.transform(F.filter(given, mistyped), lambda g: F.concat(F.lit("type of "), g["key"]))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).when(given.isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(F.array_sort(F.concat(missing, unknown, wrong))))


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result without a call: conv_id, call_id, level, turn, problems, record.

    calls: conv_id, turn, call_id, tool, arguments (JSON text). results: conv_id,
    turn, call_id, content. schemas: tool, parameter, type, required. Sorting a
    conversation by (level, turn, call_id) puts every call after those it needs. All
    levels are 0 where turn and call_id alone do so.

    `record` is the canonical JSON of arguments, id, name and result. Problems name
    missing, unknown and mistyped arguments, unknown tools, calls without a result,
    unknown references and circles. A result without a call has the problem 'no call', its own
    turn, and a record without name and arguments. If calls or results of a conversation share an identifier, the one of
    the first turn counts. Rows without conv_id or call_id cannot be linked and are left out.
    """
    order = lambda *columns: F.min(F.struct("turn", *columns)).alias("first")
    calls = calls.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(order("tool", "arguments")).select(*KEY, "first.*", F.lit(True).alias("called"))
    results = results.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(order("content")).select(*KEY, F.col("first.turn").alias("answer_turn"), "first.content", F.lit(True).alias("answered"))
    tools = (schemas.where("tool is not null and parameter is not null").groupBy("tool")
             .agg(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters")))
    uses = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$call:([^"]+)"'), 1))
    needs = calls.select(*KEY, "turn", F.explode(uses).alias("needed"))
    there = calls.select("conv_id", F.col("call_id").alias("needed"), F.col("turn").alias("needed_turn"))
    unknown = needs.join(there, ["conv_id", "needed"], "left_anti").groupBy(*KEY).agg(F.count("*").alias("unknown_references"))
    levels = call_levels(needs_out_of_turn(needs.join(there, ["conv_id", "needed"]))).withColumn("needs_others", F.lit(True))
    linked = (calls.join(levels, KEY, "left").join(unknown, KEY, "left").join(results, KEY, "full").join(tools, "tool", "left")
              .withColumn("parsed", F.try_parse_json("arguments")))
    level = F.when(F.col("needs_others").isNull(), 0).otherwise(F.col("level"))
    more = F.array_compact(F.array(F.when(F.col("answered").isNull(), "no result"), F.when(F.col("unknown_references") > 0, "unknown reference"), F.when(level.isNull(), "circle")))
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result")), {"ignoreNullFields": "false"})
    problems = F.when(F.col("called").isNull(), F.array(F.lit("no call"))).otherwise(F.concat(argument_problems(F.col("parsed"), F.col("parameters")), more))
    turn = F.when(F.col("called").isNull(), F.col("answer_turn")).otherwise(F.col("turn"))
    return linked.select(*KEY, level.alias("level"), turn.alias("turn"), problems.alias("problems"), record.alias("record"))
