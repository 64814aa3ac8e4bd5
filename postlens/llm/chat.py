"""Convert logged chat messages with tool calls into ordered, validated, canonical transcripts.

Each message has `conv_id`, `turn`, `role` and `text`. It may also have `tool_calls` (a list of
`id`, `name` and JSON-encoded `arguments`) or, if it is a tool result, the `tool_call_id` of its
call. An argument of the form `{"$result": id}` references the result of another call.

Transcripts are ordered topologically: within a message, each call comes after the calls it depends
on, and the results follow that message in the same order, regardless of their position in the log.
Results are matched to calls by a hash join on conversation and call id, so a whole conversation is
never held in memory. The same join validates references to calls in other messages. Turns are never
reordered, because that would change the chronology. Instead, a reference to a later or unknown call
is reported as a problem, which also catches every cycle that spans messages.

Invalid messages are kept, with their errors listed in `problems`. A null text or role becomes a
JSON null, null turns sort last, ties on turn are broken by a hash of the message, and a null
`conv_id` is treated as a regular conversation. Rows are deduplicated, extra columns are ignored,
and empty input gives empty output.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    format_string,
    inline,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from postlens.llm import json_values
from postlens.llm.json_values import Schema
from postlens.llm.staging import scratch_tables, store
from postlens.operators.ordering import with_running_total

RESULT_REF_KEY = "$result"
EXCHANGES_PER_PART = 1000
# If a call has more results than this, each repeated result starts its own exchange.
FLOOD_RESULTS = 1000
MESSAGE_TYPES = {
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
_RENDERED_TYPE = pa.struct(
    {
        "json": pa.string(),
        "call_ids": pa.list_(pa.string()),
        "problems": pa.list_(pa.string()),
        "uses": pa.list_(pa.struct({"used_by": pa.string(), "call_id": pa.string()})),
    }
)
_CALL_JOIN_KEYS = ["conversation", "call_id"]


def link_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return each message's `conv_id`, `position`, canonical `json`, `n_calls` and `problems`.

    `tools` maps each tool name to the JSON schema of its arguments. A message and the results of
    its calls form an `exchange`. Both `position` and `exchange` are 1-based.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    with scratch_tables(messages.sparkSession) as scratch:
        rendered = scratch(_render_messages(messages, tools))
        links = scratch(_link_calls_to_results(rendered))
        anchored = scratch(
            _non_result_messages(rendered, links).unionByName(_results(rendered, links))
        )
        validated = store(_validate_call_references(anchored, links))
    sort_keys = [col("anchor"), col("step"), col("place")]
    # Pack two counters into one running total: messages in the low 32 bits, exchanges in the high.
    increment = 1 + shiftleft(col("opens").cast("long"), 32)
    total = col("running_total")
    counter_cols = (total % 2**32).alias("position"), shiftright(total, 32).alias(
        "exchange"
    )
    with_totals = with_running_total(validated, ["conversation"], sort_keys, increment)
    return with_totals.select(
        "conversation.conv_id", *counter_cols, "json", "n_calls", "problems"
    )


def build_transcripts(
    linked: DataFrame, part_exchanges: int = EXCHANGES_PER_PART
) -> DataFrame:
    """Build a JSON transcript per conversation, splitting long ones into parts numbered from 0.

    Parts are split on exchange boundaries, so a call stays with its results unless it has more
    than `FLOOD_RESULTS` of them.
    """
    part = floor((col("exchange") - 1) / part_exchanges).alias("part")
    sorted_messages = sort_array(collect_list(struct("position", "json", "problems")))
    transcript = concat(
        lit('{"messages":['), array_join(sorted_messages["json"], ","), lit("]}")
    )
    return linked.groupBy("conv_id", part).agg(
        transcript.alias("json"),
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        flatten(sorted_messages["problems"]).alias("problems"),
    )


def _render_messages(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    @arrow_udf(from_arrow_type(_RENDERED_TYPE))
    def render(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_render_message(message, tools) for message in batch.to_pylist()],
            _RENDERED_TYPE,
        )

    fields = [
        col(name) if name in messages.columns else lit(None).cast(data_type).alias(name)
        for name, data_type in MESSAGE_TYPES.items()
    ]
    deduplicated = messages.select(
        "conv_id", "turn", struct(*fields).alias("message")
    ).distinct()
    digest = xxhash64(to_json("message")).alias("digest")
    return deduplicated.select(
        struct("conv_id").alias("conversation"),
        struct(col("turn").isNull().alias("is_last"), "turn", digest).alias("place"),
        col("message.tool_call_id").alias("call_id"),
        render("message").alias("rendered"),
    ).select(
        *_CALL_JOIN_KEYS,
        "place",
        "rendered.*",
        size("rendered.call_ids").alias("n_calls"),
    )


def _explode_calls(rendered: DataFrame) -> DataFrame:
    calls = posexplode("call_ids").alias("number", "call_id")
    return rendered.select("conversation", "place", calls).dropna(subset="call_id")


def _link_calls_to_results(rendered: DataFrame) -> DataFrame:
    """Return the log positions of the first `call` and the first `result` for each call id."""
    calls = (
        _explode_calls(rendered)
        .groupBy(_CALL_JOIN_KEYS)
        .agg(F.min(struct("place", "number")).alias("call"))
    )
    result_aggs = F.min("place").alias("result"), count("*").alias("n_results")
    results = (
        rendered.dropna(subset="call_id").groupBy(_CALL_JOIN_KEYS).agg(*result_aggs)
    )
    return calls.join(results.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _non_result_messages(rendered: DataFrame, links: DataFrame) -> DataFrame:
    """Return the messages that are not tool results, anchored at their own log positions."""
    is_reused = struct("place", "number") != col("call")
    problem = when(is_reused, "reused call id").when(
        col("result").isNull(), "unanswered call"
    )
    call_problems = (
        _explode_calls(rendered)
        .join(links.hint("shuffle_hash"), _CALL_JOIN_KEYS)
        .where(problem.isNotNull())
        .groupBy("conversation", "place")
        .agg(sort_array(collect_list(_prefix_with_call_id(problem))).alias("found"))
    )
    non_results = rendered.where(col("call_id").isNull()).join(
        call_problems, call_problems.columns[:2], "left"
    )
    return _with_sort_order(
        non_results, col("place"), lit(-1), lit(True), coalesce("found", array())
    )


def _results(rendered: DataFrame, links: DataFrame) -> DataFrame:
    """Return tool results anchored at their calls. Unmatched results keep their log positions."""
    problem = when(col("call").isNull(), "result without call").when(
        col("place") != col("result"), "repeated result"
    )
    results = rendered.dropna(subset="call_id").join(
        links.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
    )
    anchor = coalesce("call.place", "place")
    step = coalesce("call.number", lit(-1))
    is_overflow = (col("n_results") > FLOOD_RESULTS) & (col("place") != col("result"))
    opens = col("call").isNull() | is_overflow
    return _with_sort_order(
        results,
        anchor,
        step,
        opens,
        array_compact(array(_prefix_with_call_id(problem))),
    )


def _validate_call_references(anchored: DataFrame, links: DataFrame) -> DataFrame:
    """Add a problem for each reference to a call that is not in the same or an earlier message."""
    current_position = struct(col("anchor").alias("place"), col("step").alias("number"))
    problem_type = when(col("call").isNull(), "unknown").when(
        col("call") > current_position, "later"
    )
    problem = format_string("%s: uses %s call %s", "used_by", problem_type, "call_id")
    ref_problems = (
        anchored.select("conversation", "place", "anchor", "step", inline("uses"))
        .join(links.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")
        .where(problem_type.isNotNull())
        .groupBy("conversation", "place")
        .agg(sort_array(collect_list(problem)).alias("found"))
    )
    problems = concat("problems", coalesce("found", array()))
    joined = anchored.join(ref_problems, ref_problems.columns[:2], "left")
    return joined.withColumn("problems", problems).drop("found", "uses")


def _prefix_with_call_id(problem: Column) -> Column:
    return concat("call_id", lit(": "), problem)


def _with_sort_order(
    messages: DataFrame,
    anchor: Column,
    step: Column,
    opens: Column,
    new_problems: Column,
) -> DataFrame:
    """Add the sort keys and the `opens` (starts an exchange) flag, and append `new_problems`."""
    problems = concat("problems", new_problems)
    new_cols = {"anchor": anchor, "step": step, "opens": opens, "problems": problems}
    passthrough_cols = ["conversation", "place", "json", "n_calls", "uses"]
    return messages.withColumns(new_cols).select(*passthrough_cols, *new_cols)


@dataclass(frozen=True)
class _ToolCall:
    value: dict
    needs: frozenset[str]
    problems: list[str]

    @classmethod
    def checked(cls, raw_call: dict, tools: Mapping[str, Schema]) -> _ToolCall:
        """Parse and validate a logged call. Malformed JSON arguments are kept as raw text."""
        value = {name: raw_call[name] for name in ("id", "name", "arguments")}
        problems = [] if value["id"] is not None else ["no call id"]
        try:
            arguments = json_values.parse(value["arguments"] or "")
            json_values.canonical(arguments).encode()
            dependencies = frozenset(_iter_result_refs(arguments))
        except (ValueError, RecursionError):
            return cls(value, frozenset(), [*problems, "malformed arguments"])
        if value["name"] in tools:
            problems += json_values.iter_violations(
                arguments, tools[value["name"]], _is_result_ref
            )
        else:
            problems.append("unknown tool")
        return cls(value | {"arguments": arguments}, dependencies, problems)


def _render_message(
    message: dict, tools: Mapping[str, Schema]
) -> tuple[str, list, list[str], list]:
    raw_calls = filter(None, message["tool_calls"] or ())
    calls = _topological_sort([_ToolCall.checked(call, tools) for call in raw_calls])
    value = {"role": message["role"], "content": message["text"]}
    if calls:
        value["tool_calls"] = [call.value for call in calls]
    if message["tool_call_id"] is not None:
        value["tool_call_id"] = message["tool_call_id"]
    problems = [
        f"{call.value['id'] or '?'}: {problem}"
        for call in calls
        for problem in call.problems
    ]
    call_ids = [call.value["id"] for call in calls]
    local_ids = set(call_ids)
    external_refs = [
        (call.value["id"] or "?", ref_id)
        for call in calls
        for ref_id in call.needs - local_ids
    ]
    return json_values.canonical(value), call_ids, problems, external_refs


def _topological_sort(calls: list[_ToolCall]) -> list[_ToolCall]:
    """Sort with Kahn's algorithm, breaking ties by log order. Calls blocked by a cycle go last."""
    index_by_id = {
        call.value["id"]: idx for idx, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {index_by_id[ref_id] for ref_id in call.needs if ref_id in index_by_id}
        for call in calls
    ]
    dependents = defaultdict(list)
    for idx, deps in enumerate(pending_deps):
        for dep in deps:
            dependents[dep].append(idx)
    ready = [idx for idx, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        idx = heapq.heappop(ready)
        ordered.append(calls[idx])
        for dependent in dependents[idx]:
            pending_deps[dependent].remove(idx)
            if not pending_deps[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [call for call, deps in zip(calls, pending_deps, strict=True) if deps]
    for call in blocked:
        call.problems.append("circular dependency")
    return ordered + blocked


def _is_result_ref(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_REF_KEY), str)
    )


def _iter_result_refs(value: Any) -> Iterator[str]:
    if _is_result_ref(value):
        yield value[RESULT_REF_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from _iter_result_refs(child)
