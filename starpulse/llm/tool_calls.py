"""Linking of tool calls and their results for chat training data.

Calls and results are joined by identifier, ordered so that a call comes after
the one whose result it uses, checked against the tools' argument schemas, and
written as canonical JSON: sorted keys, no spaces, one form for each value.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpulse.session import materialize

KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}
CHECKED = "arguments string, problem string"


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def canonical(value: object) -> str:
    """Canonical JSON text; whole floating-point numbers are written as integers."""
    def plain(v: object) -> object:
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() else v

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def is_kind(value: object, kind: str) -> bool:
    """Whether a JSON value has a schema type; a whole number is an integer however it is written."""
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer":
        return isinstance(value, int) or isinstance(value, float) and value.is_integer()
    return isinstance(value, KINDS.get(kind, ()))


def problem_with(arguments: object, schema: Mapping | None) -> str | None:
    """What is wrong with a call's arguments, or None."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    return _broken(arguments, schema, "")


def _broken(value: object, schema: Mapping, path: str) -> str | None:
    """The first rule that a value or anything in it breaks.

    Enforced are ``type`` (one or a list), ``enum``, ``required``,
    ``properties``, ``additionalProperties: false`` and ``items``.  Others are ignored.
    """
    kinds = schema.get("type", ())
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(is_kind(value, kind) for kind in kinds):
        return f"argument {path} is not of type {' or '.join(kinds)}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"argument {path} is none of the allowed values"
    below = f"{path}." if path else ""
    if isinstance(value, dict):
        for name in schema.get("required", ()):
            if name not in value:
                return f"missing argument {below}{name}"
        known = schema.get("properties", {})
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties", True) is False:
                return f"unexpected argument {below}{name}"
            problem = _broken(value[name], known.get(name, {}), below + name)
            if problem:
                return problem
    if isinstance(value, list) and "items" in schema:
        for i, element in enumerate(value):
            problem = _broken(element, schema["items"], f"{path}[{i}]")
            if problem:
                return problem
    return None


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: how many calls come before by ``uses``; null within a cycle.

    Each round doubles the distance that a call's pointer spans, so even one
    conversation of a million chained calls takes some twenty joins.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up")).distinct()
    linked = calls.select("conv_id", "call_id", F.col("uses").alias("up")).join(
        known.withColumn("real", F.lit(True)), ["conv_id", "up"], "left")
    now = materialize(linked.select(
        "conv_id", "call_id", F.when(F.col("real"), F.col("up")).alias("up"),
        F.when(F.col("real"), 1).otherwise(0).cast("long").alias("level")), "call_levels")
    rounds = max(1, now.count()).bit_length()
    for _ in range(rounds):
        if now.filter("up is not null").isEmpty():
            break
        above = now.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        now = materialize(now.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"),
        ), "call_levels")
    return now.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call with its result, order, validity and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``kind`` (``call`` or ``result``),
    ``call_id``, ``uses`` (the call whose result this one needs), ``name`` and
    ``content``: a call's arguments as JSON text, or a result's text.

    Sorting a conversation by ``level``, ``turn`` and ``call_id`` gives a
    topological order.  A repeated call or result counts once, by its first
    turn and then its least content.  Rows without a conversation or an
    identifier are left out, as are results without a call.  ``problem`` says
    why a call is invalid, ``no result`` and ``circular`` included; such a call
    has no ``message``.
    """
    known = messages.filter("conv_id is not null and call_id is not null")
    first = F.min(F.struct("turn", "content", "name", "uses")).alias("m")
    calls = known.filter("kind = 'call'").groupBy("conv_id", "call_id").agg(first).select("conv_id", "call_id", "m.*")
    results = known.filter("kind = 'result'").groupBy("conv_id", "call_id").agg(first).select(
        "conv_id", "call_id", F.col("m.content").alias("result"), F.lit(True).alias("answered"))
    rules = {name: dict(schema) for name, schema in schemas.items()}

    @F.pandas_udf(CHECKED)
    def check(name: pd.Series, content: pd.Series) -> pd.DataFrame:
        out = []
        for tool, text in zip(name, content):
            try:
                arguments = json.loads(text, parse_constant=_refuse)
                written_once = canonical(arguments)
            except (TypeError, ValueError, RecursionError):
                out.append((None, "arguments are not JSON"))
                continue
            out.append((written_once, problem_with(arguments, rules.get(tool))))
        return pd.DataFrame(out, columns=["arguments", "problem"])

    @F.pandas_udf("string")
    def written(call_id: pd.Series, name: pd.Series, arguments: pd.Series, result: pd.Series) -> pd.Series:
        return pd.Series([
            None if a is None else f'{{"arguments":{a},"id":{canonical(i)},"name":{canonical(n)},"result":{canonical(r)}}}'
            for i, n, a, r in zip(call_id, name, arguments, result)], dtype=object)

    checked = calls.join(call_levels(calls), ["conv_id", "call_id"]).join(
        results, ["conv_id", "call_id"], "left").withColumn("checked", check("name", "content"))
    problem = F.coalesce(
        "checked.problem", F.when(F.col("answered").isNull(), "no result"), F.when(F.col("level").isNull(), "circular"))
    return checked.withColumn("problem", problem).select(
        "conv_id", "call_id", "level", "turn", "name", "uses", "problem",
        written(F.col("call_id").cast("string"), "name", F.when(F.col("problem").isNull(), F.col("checked.arguments")), "result").alias("message"))
