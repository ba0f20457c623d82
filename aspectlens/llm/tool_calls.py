"""Tool calls of conversations joined with their results, checked, ordered and serialised.

All steps are DataFrame operations. Calls and results meet in a hash join on conversation
and call id, which spreads one long conversation over all tasks. A call that uses the result
of another names it in its arguments as ``{"$result": "<call id>"}`` and comes after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.storage import stored

KEY = ["conv_id", "call_id"]
_REFERENCE = r'"\$result"\s*:\s*"([^"]+)"'


def _first_per_call(rows: DataFrame, values: list[str]) -> DataFrame:
    """One row per call id, the earliest turn winning, then the smallest values."""
    held = F.min(F.struct("turn", *values)).alias("_first")
    return rows.groupBy(*KEY).agg(held).select(*KEY, "_first.*")


def chain_ends(single: DataFrame) -> DataFrame:
    """(conv_id, call_id, to, steps): the end of each chain of calls that need one other each.

    ``single`` has the same columns, with the call needed in ``to`` and 1 in ``steps``. Every pass
    doubles the steps that a call looks ahead, so a chain of a thousand calls takes ten passes.
    A call that leads into a circle keeps pointing at a call of ``single``.
    """
    waiting = None
    while True:
        ahead = single.select("conv_id", F.col("call_id").alias("to"), F.col("to").alias("_to"), F.col("steps").alias("_steps"))
        moved = stored(single.join(ahead, ["conv_id", "to"], "left").select(
            *KEY, F.coalesce("_to", "to").alias("to"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("_to").isNotNull().alias("moved")), "call-chains")
        single, before, waiting = moved.drop("moved"), waiting, moved.where("moved").count()
        if waiting in (0, before):
            return single


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other, else one above all they need.

    Calls that wait for each other, directly or in a circle, have no order and are left out.
    Needed calls that do not exist are ignored. Chains of calls with one need each are followed
    to their ends first. What is left are calls with several needs, settled one level a pass.
    """
    known = calls.select(*KEY)
    needs = stored(calls.select(*KEY, F.explode(F.array_distinct("needs")).alias("need"))
                   .join(known.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_semi"), "call-needs")
    counted = needs.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min("need").alias("to"))
    chains = chain_ends(counted.where("n = 1").select(*KEY, "to", F.lit(1).cast("long").alias("steps")))
    settled = stored(known.join(needs.select(*KEY).distinct(), KEY, "left_anti").withColumn("level", F.lit(0).cast("long")), "call-level")

    ends = chains.select("conv_id", F.col("call_id").alias("need"), "to", "steps")
    open_needs = (needs.join(counted.where("n > 1").select(*KEY), KEY, "left_semi").join(ends, ["conv_id", "need"], "left")
                  .select(*KEY, F.coalesce("to", "need").alias("to"), (F.coalesce("steps", F.lit(0)) + 1).alias("steps"),
                          F.lit(None).cast("long").alias("above")))
    ready = settled
    while True:
        found = ready.select("conv_id", F.col("call_id").alias("to"), "level")
        open_needs = stored(open_needs.join(found, ["conv_id", "to"], "left").select(
            *KEY, "to", "steps", F.coalesce("above", F.col("level") + F.col("steps")).alias("above")), "call-needs")
        ready = stored(open_needs.groupBy(*KEY).agg(F.max("above").alias("level"), F.count_if(F.col("above").isNull()).alias("n"))
                       .where("n = 0").drop("n"), "call-level")
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        open_needs = open_needs.join(ready.select(*KEY), KEY, "left_anti")
    along = (chains.join(settled.select("conv_id", F.col("call_id").alias("to"), "level"), ["conv_id", "to"])
             .select(*KEY, (F.col("level") + F.col("steps")).alias("level")))
    return settled.unionByName(along).withColumn("level", F.col("level").cast("int"))


def _json_type(value_type: Column) -> Column:
    """The JSON Schema name of a variant's SQL type."""
    return (F.when(value_type == "BIGINT", "integer").when(value_type.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
            .when(value_type.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number").when(value_type == "VOID", "null")
            .otherwise(F.lower(F.regexp_extract(value_type, r"^\w+", 0))))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's JSON arguments, in a fixed order; an empty array if nothing.

    ``parameters`` maps each parameter to its JSON type and whether it is required. An
    integer also passes as a number. Null parameters mean an unknown tool.
    """
    types = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda _, v: _json_type(F.schema_of_variant(v)))
    named, wanted = F.map_keys(types), F.map_keys(parameters)
    missing = F.filter(wanted, lambda p: parameters[p]["required"] & ~F.array_contains(named, p))
    unknown = F.array_except(named, wanted)
    wrong = F.filter(F.array_intersect(named, wanted), lambda p: (types[p] != parameters[p]["type"])
                     & ~((types[p] == "integer") & (parameters[p]["type"] == "number")))
    label = lambda prefix, names: F.transform(F.array_sort(names), lambda p: F.concat(F.lit(prefix), p))
    return (F.when(F.try_parse_json(arguments).isNull() | types.isNull(), F.array(F.lit("arguments are not a JSON object")))
            .when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.concat(label("missing: ", missing), label("unknown: ", unknown), label("wrong type: ", wrong))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result that no call asked for, with its canonical JSON.

    Takes ``calls`` (conv_id, turn, call_id, name, arguments), ``results`` (conv_id, turn,
    call_id, content) and ``schemas`` (name, parameter, type, required). Returns conv_id,
    level, turn, call_id, name, status, problems and message. Within a conversation the
    order is level, then turn, then call_id; every call comes after those it needs.

    * ``status`` is ``answered``, ``unanswered`` or ``unasked`` (a result without a call).
    * ``problems`` lists faults of the arguments, and ``circular`` for a call without an
      order, whose level is null.
    * ``message`` has sorted keys, no white space and no null members. Arguments that are not
      JSON are given as a string.

    Where an id repeats within a conversation the earliest turn counts. Rows without a
    conversation or call id cannot be linked; they are returned as unanswered or unasked,
    each by itself. Empty tables are allowed everywhere; other columns are ignored.
    """
    text = lambda *names: [F.col(x).cast("string").alias(x) for x in names]
    calls = calls.select("conv_id", F.col("turn").cast("long").alias("turn"), *text("call_id", "name", "arguments"))
    results = results.select("conv_id", F.col("turn").cast("long").alias("turn"), *text("call_id", "content"))
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    asked = stored(_first_per_call(calls.where(linked), ["name", "arguments"])
                   .withColumn("needs", F.regexp_extract_all("arguments", F.lit(_REFERENCE), F.lit(1))), "tool-calls")
    answers = _first_per_call(results.where(linked), ["content"]).select(*KEY, "content", F.lit(True).alias("_answered"))

    known = (schemas.where(F.col("name").isNotNull() & F.col("parameter").isNotNull()).groupBy("name", "parameter")
             .agg(F.max(F.struct(F.coalesce("type", F.lit("null")).alias("type"),
                                 F.coalesce("required", F.lit(False)).alias("required"))).alias("rule"))
             .groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("parameter", "rule"))).alias("_parameters")))
    ordered = (asked.join(answers, KEY, "left").join(call_levels(asked), KEY, "left")
               .withColumn("_circular", F.col("level").isNull()).drop("needs"))
    alone = (calls.where(~linked).withColumns({"content": F.lit(None).cast("string"), "_answered": F.lit(None).cast("boolean"),
                                               "level": F.lit(0), "_circular": F.lit(False)}))
    rows = ordered.unionByName(alone).join(known, "name", "left")
    problems = F.concat(argument_problems(F.col("arguments"), F.col("_parameters")),
                        F.when(F.col("_circular"), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>")))
    rows = rows.withColumns({"problems": problems,
                             "status": F.when(F.col("_answered"), "answered").otherwise("unanswered")})

    unasked = (results.where(linked).join(asked.select(*KEY), KEY, "left_anti").unionByName(results.where(~linked))
               .withColumns({"level": F.lit(0), "status": F.lit("unasked"), "problems": F.array().cast("array<string>"),
                             "name": F.lit(None).cast("string"), "arguments": F.lit(None).cast("string")}))
    columns = ["conv_id", "level", "turn", "call_id", "name", "status", "problems"]
    both = rows.select(*columns, "arguments", "content").unionByName(unasked.select(*columns, "arguments", "content"))
    return both.select(*columns, _canonical_message().alias("message"))


def _canonical_message() -> Column:
    """One JSON object per row; variants keep their keys sorted and their numbers in one form."""
    arguments = F.try_parse_json("arguments")
    rest = ["call_id", "name", F.col("content").alias("result")]
    return (F.when(arguments.isNotNull(), F.to_json(F.struct(arguments.alias("arguments"), *rest)))
            .otherwise(F.to_json(F.struct("arguments", *rest))))
