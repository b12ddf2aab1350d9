"""Link the tool calls of chats with their results and write them as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.locations import shared_work_dir

# Types of JSON Schema and the types that Spark reports for JSON values.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def call_steps(calls: DataFrame) -> DataFrame:
    """Topological order of calls as ``(chat, call, step)``: a call's ``step`` is above that of the call it needs.

    ``calls`` has ``chat``, ``call`` and ``needs`` (the call of the same chat whose result it uses, or NULL). A call
    that needs a missing one starts at 0; one that needs itself, directly or around a cycle, has a NULL step. Every
    round doubles the distance that is known, so a chain of n calls takes log2(n) joins, each written with
    ``checkpoint()``. No chat is gathered in one task.
    """
    shared_work_dir(calls.sparkSession)
    first = calls.where("call IS NOT NULL").groupBy("chat", "call").agg(F.min("needs").alias("needs"))
    present = first.select(F.col("chat").alias("c"), F.col("call").alias("needs"))
    known = first.join(present, first["chat"].eqNullSafe(present["c"]) & (first["needs"] == present["needs"]), "left")
    known = known.select(first["chat"], first["call"], present["needs"].alias("root"), present["needs"].isNotNull().cast("bigint").alias("step")).checkpoint()
    span, total = 1, known.count()
    while span <= total and not known.where("root IS NOT NULL").isEmpty():
        above = known.select(F.col("chat").alias("c"), F.col("call").alias("via"), F.col("root").alias("next"), F.col("step").alias("more"))
        known = known.join(above, known["chat"].eqNullSafe(above["c"]) & (known["root"] == above["via"]), "left")
        known = known.select("chat", "call", F.col("next").alias("root"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")).checkpoint()
        span *= 2
    return known.select("chat", "call", F.when(F.col("root").isNull(), F.col("step")).alias("step"))


def _entries(value: Column) -> Column:
    """The fields of a JSON object as a map; NULL for anything else."""
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value.cast("map<string, variant>"))


def _has_type(value: Column, name: Column) -> Column:
    kinds = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    return F.coalesce(F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), F.element_at(kinds, name), F.lit(")$"))), F.lit(False))


def fits_schema(arguments: Column, parameters: Column) -> Column:
    """Whether a parsed JSON object has all required parameters, no unknown ones, and the right types and values.

    ``parameters`` is an array of structs with these fields, of which all but the first two can be NULL:

    * ``name`` and ``type`` (as in JSON Schema)
    * ``required``: within the object that holds it, if that is given
    * ``inside``: for a parameter in a nested object the names that lead to that object, from the outermost
    * ``items``: the type of an array's items
    * ``allowed``: the values that it can have, as text

    A nested object of which no parameter is described can hold anything.
    """

    def holder(inside: Column) -> Column:
        return F.aggregate(inside, arguments, lambda value, name: F.element_at(_entries(value), name))

    def path(parameter: Column) -> Column:
        return F.coalesce(parameter["inside"], F.array().cast("array<string>"))

    def right(parameter: Column) -> Column:
        given = _entries(holder(path(parameter)))
        value = F.element_at(given, parameter["name"])
        items = F.when(F.schema_of_variant(value).startswith("ARRAY"), value.cast("array<variant>"))
        fits = _has_type(value, parameter["type"])
        fits &= parameter["items"].isNull() | F.coalesce(F.forall(items, lambda item: _has_type(item, parameter["items"])), F.lit(False))
        fits &= parameter["allowed"].isNull() | F.coalesce(F.array_contains(parameter["allowed"], F.try_variant_get(value, "$", "string")), F.lit(False))
        # Without the object that holds it, a parameter isn't missed.
        return F.when(F.map_contains_key(given, parameter["name"]), fits).otherwise(given.isNull() | ~F.coalesce(parameter["required"], F.lit(False)))

    def all_known(inside: Column) -> Column:
        names = F.transform(F.filter(parameters, lambda p: path(p) == inside), lambda p: p["name"])
        return F.coalesce(F.size(F.array_except(F.map_keys(_entries(holder(inside))), names)) <= 0, F.lit(True))

    holders = F.array_distinct(F.concat(F.array(F.array().cast("array<string>")), F.transform(parameters, path)))
    return F.coalesce(_entries(arguments).isNotNull() & F.forall(parameters, right) & F.forall(holders, all_known), F.lit(False))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """A row for each call with its result, its place in the order of calls, and both as canonical JSON.

    ``calls`` has ``chat``, ``turn``, ``call``, ``tool``, ``arguments`` (JSON text) and ``needs`` (see :func:`call_steps`);
    ``results`` has ``chat``, ``call`` and ``content``; ``tools`` has ``tool`` and ``parameters`` (see :func:`fits_schema`; fields that
    can be NULL can also be left out).

    * ``step``: sorting a chat by ``step``, ``turn`` and ``call`` puts every call after the one it needs
    * ``status``: ``linked``, ``no result`` or ``cycle``; ``n_results`` counts different results, of which the smallest is linked
    * ``valid``: the tool is known and the arguments are JSON that fits its parameters
    * ``json``: object keys sorted, no white space; arguments that aren't JSON stay a string

    Repeated rows of any table count once. A call with a NULL id has no result and its step is 0. Of several
    definitions of a tool the smallest counts. Other columns are ignored.
    """
    calls = calls.select("chat", "turn", "call", "tool", "arguments", "needs").distinct()
    steps = call_steps(calls).toDF("s_chat", "s_call", "step")
    found = results.where("call IS NOT NULL").groupBy("chat", "call").agg(F.min("content").alias("result"), F.count_distinct("content").alias("n_results")).toDF("r_chat", "r_call", "result", "n_results")
    schemas = tools.where("tool IS NOT NULL").groupBy(F.col("tool").alias("t_tool")).agg(F.min("parameters").alias("parameters"))
    described = tools.schema["parameters"].dataType.elementType.names
    fields = {"name": "string", "type": "string", "required": "boolean", "inside": "array<string>", "items": "string", "allowed": "array<string>"}
    whole = F.transform("parameters", lambda p: F.struct(*((p[name] if name in described else F.lit(None)).cast(kind).alias(name) for name, kind in fields.items())))
    schemas = schemas.withColumn("parameters", whole)

    linked = calls.join(steps, F.col("chat").eqNullSafe(F.col("s_chat")) & (F.col("call") == F.col("s_call")), "left")
    linked = linked.join(found, F.col("chat").eqNullSafe(F.col("r_chat")) & (F.col("call") == F.col("r_call")), "left")
    linked = linked.join(schemas, F.col("tool") == F.col("t_tool"), "left").withColumn("parsed", F.try_parse_json("arguments"))
    cycle = F.col("s_call").isNotNull() & F.col("step").isNull()
    as_string = F.to_json(F.array("arguments"))
    # Whole numbers end in .0 if they were sent with an exponent; strings are matched as a whole and stay.
    plain = F.regexp_replace(F.to_json("parsed"), r'("(?:[^"\\]|\\.)*+")|\.0(?=[,\]}]|$)', "$1")
    arguments = F.coalesce(plain, F.when(F.col("arguments").isNotNull(), as_string.substr(F.lit(2), F.length(as_string) - 2)))
    rest = F.to_json(F.struct("call", "result", "tool"))
    return linked.select(
        "chat",
        "turn",
        "call",
        F.when(~cycle, F.coalesce("step", F.lit(0))).alias("step"),
        F.when(cycle, "cycle").when(F.col("n_results") > 0, "linked").otherwise("no result").alias("status"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        fits_schema(F.col("parsed"), F.col("parameters")).alias("valid"),
        F.concat(F.lit('{"arguments":'), F.coalesce(arguments, F.lit("null")), F.when(rest == "{}", "}").otherwise(F.concat(F.lit(","), rest.substr(F.lit(2), F.length(rest))))).alias("json"),
    )
