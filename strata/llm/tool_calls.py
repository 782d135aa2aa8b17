"""Linking tool calls of conversations to their results.

Calls and results meet in a join on conversation, call id and use of the id.  A call may
take the result of another as an argument, written {"$call": id}; levels order
the calls so that each comes after those it needs.  Arguments are checked
against the tools' JSON schemas, and every call is written as canonical JSON:
sorted keys, no spaces, no escapes that are not needed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored

NEEDED = r'"\$call"\s*:\s*"([^"\\]+)"'
TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
CHECKED = "errors array<string>, record string"
# Whole numbers below this are exact however they are written.
EXACT = 2**53


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """What in ``value`` breaks a JSON schema of types, required and allowed properties, enums and bounds."""
    if isinstance(value, dict) and set(value) == {"$call"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    # True and False are numbers to Python, not to JSON.
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at}: not an allowed value")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        errors.append(f"{at}: out of bounds")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        if schema.get("additionalProperties") is False:
            errors += [f"{at}.{k}: unknown" for k in sorted(set(value) - set(known))]
        for k in sorted(set(value) & set(known)):
            errors += schema_errors(value[k], known[k], f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{at}[{k}]")
    return errors


def whole_numbers(value: object) -> object:
    """The value with numbers such as 1.0 as integers, at any depth."""
    if isinstance(value, float) and value.is_integer() and abs(value) < EXACT:
        return int(value)
    if isinstance(value, dict):
        return {k: whole_numbers(v) for k, v in value.items()}
    return [whole_numbers(v) for v in value] if isinstance(value, list) else value


def storable(text: str) -> str:
    """The text with halves of character pairs, which no file can hold, written as escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: object) -> str:
    """One text for equal values: sorted keys, no spaces, whole numbers without a fraction."""
    return storable(json.dumps(whole_numbers(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _check(schemas: dict[str, dict]):
    def one(call_id: str | None, name: str | None, arguments: str | None, result: str | None) -> tuple[list[str], str]:
        errors = [] if name in schemas else ["unknown tool"]
        try:
            parsed = whole_numbers(json.loads(arguments or "{}"))
            written = {"arguments": parsed, "id": call_id, "name": name, "result": result}
            record = canonical(written)
            errors += schema_errors(parsed, schemas.get(name, {}))
        except (ValueError, RecursionError):
            # The text is kept as it is, so that nothing is lost.
            errors.append("arguments are not JSON")
            record = canonical({"arguments": arguments, "id": call_id, "name": name, "result": result})
        return [storable(e) for e in errors], record

    def checked(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = zip(*[c.astype(object).where(c.notna(), None) for c in columns])
            yield pd.DataFrame([one(*row) for row in rows], columns=["errors", "record"])

    return F.pandas_udf(checked, CHECKED)


def _needs(calls: DataFrame) -> DataFrame:
    """(call_no, needed): the numbers of the calls whose results each call takes.

    Of several uses of an id, the latest up to the call's own turn is meant, or
    else the first.  A call that names its own id means the use before it.
    """
    asked = calls.select("conv_id", F.explode(F.array_distinct("needs")).alias("id"), "call.turn", "call_no", "call_id", "before")
    made = calls.where("call_id is not null").select(
        "conv_id", F.col("call_id").alias("id"), "call.turn", F.struct("use", F.col("call_no").alias("no")).alias("made"))
    same_id = Window.partitionBy("conv_id", "id")
    meant = F.coalesce(F.max("made").over(same_id.orderBy("turn")), F.min("made").over(same_id))["no"]
    needed = F.when(F.col("id") == F.col("call_id"), F.coalesce("before", "call_no")).otherwise(meant)
    return (
        asked.unionByName(made, allowMissingColumns=True).withColumn("needed", needed)
        .where("call_no is not null and needed is not null").select("call_no", "needed"))


def _levels(calls: DataFrame) -> DataFrame:
    """(call_no, level): 0 for calls that need no other, else one more than the highest needed.

    Each round settles the calls whose needs are settled, so rounds grow with
    the longest chain of calls.  Calls in or behind a circle get no level.
    """
    waiting = stored(_needs(calls), "tool-calls")
    first = calls.select("call_no").join(waiting, "call_no", "left_anti")
    settled = new = stored(first.withColumn("level", F.lit(0)), "tool-calls")
    while not waiting.isEmpty() and not new.isEmpty():
        known = settled.select(F.col("call_no").alias("needed"), F.col("level").alias("below"))
        new = stored(
            waiting.join(known, "needed", "left").groupBy("call_no")
            .agg(F.bool_and(F.col("below").isNotNull()).alias("ready"), (F.max("below") + 1).alias("level"))
            .where("ready").drop("ready"), "tool-calls")
        waiting = stored(waiting.join(new, "call_no", "left_anti"), "tool-calls")
        settled = settled.unionByName(new)
    return settled


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """A row per call of each conversation, and per result without a call.

    ``messages`` has (conv_id, turn, role, text, tool_calls, tool_call_id);
    ``tool_calls`` is an array of (id, name, arguments).  ``schemas`` has the
    JSON schema of each tool's arguments.

    Returns (conv_id, call_id, level, call_turn, result_turn, status, errors,
    record).  Ordered by level and turn, the calls of a conversation come after
    all they need; a call in a circle has no level.  Status is ``linked``,
    ``unanswered``, ``early`` (the result comes before the call) or ``orphan``
    (a result without a call).  Where an id is used again, its n-th call, by
    turn and position, takes its n-th result, and ``errors`` of the later calls
    says so.  Calls and results without an id cannot be linked: each is a row
    that counts as unanswered or orphan.
    """
    same_id = Window.partitionBy("conv_id", "call_id")
    in_turn = same_id.orderBy("call")
    calls = stored(
        messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("at", "call"))
        .select("conv_id", F.col("call.id").alias("call_id"), F.struct("turn", "at", "call.name", "call.arguments").alias("call"))
        .withColumn("use", F.row_number().over(in_turn))
        .withColumn("needs", F.coalesce(F.regexp_extract_all("call.arguments", F.lit(NEEDED), F.lit(1)), F.array().cast("array<string>")))
        # Stored, so that the numbers stay as they are.
        .withColumn("call_no", F.monotonically_increasing_id()), "tool-calls")
    calls = stored(calls.withColumn("before", F.lag("call_no").over(same_id.orderBy("use"))), "tool-calls")
    results = (
        messages.where("role = 'tool'")
        .select("conv_id", F.col("tool_call_id").alias("call_id"), F.struct("turn", F.col("text").alias("result")).alias("answer"))
        .withColumn("use", F.row_number().over(same_id.orderBy("answer"))))
    linked = calls.join(_levels(calls), "call_no", "left").join(results, ["conv_id", "call_id", "use"], "full")
    status = (
        F.when(F.col("call").isNull(), "orphan").when(F.col("answer").isNull(), "unanswered")
        .when(F.col("answer.turn") <= F.col("call.turn"), "early").otherwise("linked"))
    checked = linked.withColumn(
        "checked", _check(schemas)("call_id", "call.name", "call.arguments", "answer.result"))
    none = F.array().cast("array<string>")
    again = F.col("call_id").isNotNull() & (F.col("use") > 1)
    errors = F.when(F.col("call").isNull(), none).otherwise(F.concat(
        "checked.errors", F.when(again, F.array(F.lit("id used again"))).otherwise(none)))
    return checked.select(
        "conv_id", "call_id", "level", F.col("call.turn").alias("call_turn"), F.col("answer.turn").alias("result_turn"),
        status.alias("status"), errors.alias("errors"), F.col("checked.record").alias("record"))
