"""Chats with tool calls, formatted as training records.

Tool results arrive as messages of their own, often late or out of order. Calls and
results are joined by their identifier, every result is placed after the message that
called for it, arguments are checked against the tools' schemas, and each message
becomes one line of canonical JSON. Nothing is gathered by conversation, so a
conversation may be as long as it likes.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def schema_problem(value, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which ``value`` departs from a JSON schema, or None.

    Covers type, enum, properties, required, additionalProperties false and items.
    """
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool)) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the listed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if problem := schema_problem(value[name], known[name], f"{at}.{name}"):
                    return problem
            elif schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (schema_problem(item, schema["items"], f"{at}[{k}]") for k, item in enumerate(value))), None)
    return None


def _checked(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[str, str | None]:
    """(arguments as canonical JSON, what is wrong with them)."""
    try:
        value = json.loads(arguments or "{}")
        text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    except (ValueError, RecursionError):
        return json.dumps(arguments, ensure_ascii=False), "arguments: not JSON"
    return text, schema_problem(value, schemas[name]) if name in schemas else "unknown tool"


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One training record per message, in an order where every result follows its call.

    ``messages``: conv_id, turn, role, text, tool_calls (array of id, name and arguments as
    JSON text) and tool_call_id (on results, whose role is ``tool``). ``schemas``: the JSON
    schema of each tool's arguments.

    Returns conv_id, place (turn of the message, or of the call a result answers), step (0
    for the message itself, then its results in the order of the calls), turn, record and
    problem. Sort a conversation by place, step and turn. ``record`` is JSON with sorted keys
    and no white space. ``problem`` tells what is wrong: arguments against their schema, an
    unknown tool, a call that no result answers, a result that no call asked for. If several
    messages use one call id, the first counts. No message is dropped; NULL or empty texts
    become empty content, NULL conversations stay as they are.
    """
    @F.pandas_udf("text string, problem string")
    def checked(names: pd.Series, arguments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_checked(*call, schemas) for call in zip(names, arguments)], columns=["text", "problem"])

    rows = messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"), "tool_calls", "tool_call_id")
    asked = rows.select("conv_id", "turn", F.posexplode("tool_calls").alias("number", "call")).where("call.id IS NOT NULL")
    first = Window.partitionBy("conv_id", "id").orderBy("asked_turn", "number")
    asked = (asked.select("conv_id", F.col("call.id").alias("id"), F.col("turn").alias("asked_turn"), "number")
             .withColumn("copy", F.row_number().over(first)).where("copy = 1").drop("copy"))
    results = rows.where("role = 'tool'").alias("r")
    linked = results.join(asked.alias("a"), F.expr("r.conv_id <=> a.conv_id AND r.tool_call_id = a.id"), "left")
    answers = linked.select(
        "r.conv_id", F.coalesce("asked_turn", "turn").alias("place"), F.coalesce(F.col("number") + 1, F.lit(0)).alias("step"), "turn",
        F.to_json(F.struct(F.col("text").alias("content"), "role", "tool_call_id")).alias("record"),
        F.when(F.col("id").isNull(), "no call asked for this result").alias("problem"))
    # Calls are checked one by one and put back into their message by position.
    said = rows.where("role IS NULL OR role != 'tool'")
    plain = said.where("tool_calls IS NULL OR size(tool_calls) = 0").select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).alias("step"), "turn",
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("record"), F.lit(None).cast("string").alias("problem"))
    answered = results.where("tool_call_id IS NOT NULL").select("conv_id", F.col("tool_call_id").alias("id")).distinct().alias("d")
    calls = (said.where("size(tool_calls) > 0").withColumn("message", F.monotonically_increasing_id())
             .select("message", "conv_id", "turn", "role", "text", F.posexplode("tool_calls").alias("number", "call"))
             .withColumn("arguments", checked("call.name", "call.arguments")).alias("c")
             .join(answered, F.expr("c.conv_id <=> d.conv_id AND c.call.id = d.id"), "left"))
    call = F.concat(F.lit('{"arguments":'), F.col("arguments.text"), F.lit(","), F.expr("substring(to_json(named_struct('id', call.id, 'name', call.name)), 2)"))
    wrong = F.coalesce("arguments.problem", F.when(F.col("d.id").isNull(), "no result answers this call"))
    calling = (calls.select("message", "c.conv_id", "turn", "role", "text", F.struct("number", call.alias("call"), wrong.alias("problem")).alias("own"))
               .groupBy("message", "conv_id", "turn", "role", "text").agg(F.array_sort(F.collect_list("own")).alias("own"))
               .select("conv_id", F.col("turn").alias("place"), F.lit(0).alias("step"), "turn",
                       F.concat(F.expr("trim(TRAILING '}' FROM to_json(named_struct('content', text, 'role', role)))"), F.lit(',"tool_calls":['),
                                F.array_join("own.call", ","), F.lit("]}")).alias("record"),
                       F.expr("try_element_at(filter(own.problem, p -> p IS NOT NULL), 1)").alias("problem")))
    return plain.unionByName(calling).unionByName(answers)
