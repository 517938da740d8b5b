"""Format tool-use conversations: link calls to results, then order, validate and serialize them.

Calls are hash-joined to their results on the conversation id and call id. The calls in a message
are sorted topologically by their dependencies, and each result is placed directly after its call.
No step collects a whole conversation, so conversations of any length are distributed across tasks.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    expr,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from depotlens.llm.json_schema import parse_json, schema_violations
from depotlens.operators.joins import lookup, union_all
from depotlens.sources.workspace import materialize

MESSAGES_SCHEMA = """conv_id bigint, turn bigint, role string, text string, tool_call_id string,
    tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>
"""
TURNS_PER_RECORD = 256

_IS_RESULT = "role <=> 'tool'"
_NO_LEVEL = (1 << 31) - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one event per message, call and result in ``messages`` (see ``MESSAGES_SCHEMA``).

    A message with the role ``tool`` is the result of the call ``tool_call_id``. ``tools`` maps
    each tool name to the JSON Schema of its arguments. An event has a ``kind``, canonical ``json``
    and a position: ``conv_id``, ``turn`` and ``step``. Calls and results also have a ``call_id``
    and a ``tool``. A message is at step zero. Its calls follow in order of dependency depth, with
    ties broken by input order.

    Invalid events are kept, with their validation errors listed in ``problems``:

    - calls: ``missing_id``, ``duplicate_id`` (already used by an earlier call), ``unanswered``,
      ``dependency_cycle`` (in or downstream of a cycle; these sort last), ``unknown_dependency``
      (not a call in this message or an earlier turn), ``unknown_tool``, ``malformed_arguments``,
      and a ``path: keyword`` entry for each schema violation in the arguments;
    - results: ``orphan_result`` and ``duplicate_result`` (both keep their original turn).

    Exact duplicate rows are removed. Distinct messages at the same turn are all kept, and a
    content hash breaks ties when they use the same id. A null ``conv_id`` is treated as a regular
    key, a null turn sorts first, and other null fields are omitted from the JSON. Extra columns
    are ignored, missing columns are treated as null, and empty input produces no events.
    """
    messages = messages.to(DataType.fromDDL(MESSAGES_SCHEMA))
    calls = materialize(_extract_calls(messages.filter(f"NOT {_IS_RESULT}")))
    results = materialize(_extract_results(messages.filter(_IS_RESULT)))
    # Deduplicate both sides on the join key so that a heavily reused id cannot cause fan-out.
    first_calls = _first_per_link(calls, struct("place", "tool"), "call")
    first_results = _first_per_link(results, col("place"), "result")
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "link", "left")
    )
    return union_all(
        [
            _call_events(calls, links, tools),
            _result_events(results, links),
            _message_events(messages.filter(f"NOT {_IS_RESULT}")),
        ]
    )


def build_transcripts(
    events: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Build ordered JSON event arrays per conversation, one per ``turns_per_record`` turns."""
    sorted_json = "sort_array(collect_list(struct(turn, step, json))).json"
    return events.groupBy("conv_id", expr(f"turn div {turns_per_record} AS part")).agg(
        expr(f"concat('[', array_join({sorted_json}, ','), ']') AS json"),
        expr("sum(size(problems)) AS n_problems"),
    )


def _extract_calls(messages: DataFrame) -> DataFrame:
    """Extract distinct calls, each with its topological ``rank`` within its message."""
    # Kahn's algorithm: iteration n assigns level n to calls whose dependencies all have a level.
    levels_expr = """aggregate(
        sequence(1, size(needs)), array_repeat(int(NULL), size(needs)),
        (levels, depth) -> if(depth > 1 AND NOT array_contains(levels, depth - 1) <=> true, levels,
            transform(needs, (need, i) -> coalesce(
                levels[i], if(forall(need, j -> levels[j - 1] IS NOT NULL), depth, NULL)))))"""
    dependency_positions_expr = (
        "array_remove(transform(wanted, id -> array_position(ids, id)), 0)"
    )
    sorted_calls_expr = f"""sort_array(transform(levels, (level, i) -> struct(
        coalesce(level, {_NO_LEVEL}) AS level, i, tool_calls[i] AS call, wanted[i] AS wanted,
        array_except(wanted[i], ids) AS from_earlier)))"""
    return (
        messages.filter("size(tool_calls) > 0")
        .selectExpr(
            *("conv_id", "turn", "tool_calls", "tool_calls.id AS ids"),
            """transform(tool_calls, call -> sort_array(
                array_distinct(array_compact(coalesce(call.depends_on, array()))))) AS wanted""",
        )
        .withColumn(
            "needs", expr(f"transform(wanted, wanted -> {dependency_positions_expr})")
        )
        .withColumn("levels", expr(levels_expr))
        .selectExpr(
            "conv_id", "turn", f"posexplode({sorted_calls_expr}) AS (rank, entry)"
        )
        .selectExpr(
            "struct(conv_id, entry.call.id AS id) AS link",
            "struct(turn, rank, xxhash64(entry) AS digest) AS place",
            "entry.call.name AS tool",
            "entry.call.arguments",
            "entry.wanted",
            "entry.from_earlier",
            f"entry.level = {_NO_LEVEL} AS in_cycle",
        )
        .distinct()
    )


def _extract_results(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "struct(conv_id, tool_call_id AS id) AS link",
        "struct(turn, xxhash64(text) AS digest) AS place",
        "text",
    ).distinct()


def _first_per_link(df: DataFrame, value: Column, alias: str) -> DataFrame:
    return (
        df.filter("link.id IS NOT NULL").groupBy("link").agg(F.min(value).alias(alias))
    )


def _call_events(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    first_calls = links.selectExpr(
        "link", "call.place", "result IS NOT NULL AS answered"
    )
    deps = calls.selectExpr("link AS caller", "place", "explode(from_earlier) AS id")
    deps = deps.selectExpr("caller", "place", "struct(caller.conv_id, id) AS link")
    joined_deps = lookup(
        deps, links.select("link", "call"), "link", "left", spread_by="place"
    )
    unmet_deps = (
        joined_deps.filter(
            "call IS NULL OR struct(call.place.turn) >= struct(place.turn)"
        )
        .selectExpr("caller AS link", "place", "true AS unmet")
        .distinct()
    )
    # Including ``place`` in the join key avoids skew when many calls share an id.
    calls = (
        calls.join(first_calls.hint("shuffle_hash"), ["link", "place"], "left")
        .join(unmet_deps.hint("shuffle_hash"), ["link", "place"], "left")
        .withColumn("parsed", parse_json(col("arguments")))
    )
    schema_errors = array(lit("unknown_tool"))
    for name, schema in tools.items():
        violations = schema_violations(col("parsed"), schema)
        schema_errors = when(col("tool") == name, violations).otherwise(schema_errors)
    problems = _problems_column(
        missing_id="link.id IS NULL",
        duplicate_id="link.id IS NOT NULL AND answered IS NULL",
        unanswered="NOT answered",
        dependency_cycle="in_cycle",
        unknown_dependency="unmet",
        malformed_arguments="parsed IS NULL",
    )
    payload = _json_column(
        arguments="parsed",
        depends_on="if(size(wanted) > 0, wanted, NULL)",
        id="link.id",
        name="tool",
        raw_arguments="if(parsed IS NULL, arguments, NULL)",
        type="'call'",
    )
    return calls.select(
        "link.conv_id",
        "place.turn",
        expr("2 * place.rank + 1 AS step"),
        lit("call").alias("kind"),
        col("link.id").alias("call_id"),
        "tool",
        concat(problems, schema_errors).alias("problems"),
        payload,
    )


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    linked = lookup(results, links, "link", "left", spread_by="place").withColumns(
        {"answers": expr("place <=> result"), "parsed": parse_json(col("text"))}
    )
    return linked.select(
        "link.conv_id",
        expr("if(answers, call.place.turn, place.turn) AS turn"),
        expr("if(answers, 2 * call.place.rank + 2, 0) AS step"),
        lit("result").alias("kind"),
        col("link.id").alias("call_id"),
        "call.tool",
        _problems_column(
            orphan_result="call IS NULL",
            duplicate_result="call IS NOT NULL AND NOT answers",
        ),
        _json_column(
            content="parsed",
            id="link.id",
            name="call.tool",
            text="if(parsed IS NULL, text, NULL)",
            type="'result'",
        ),
    )


def _message_events(messages: DataFrame) -> DataFrame:
    distinct_messages = messages.select("conv_id", "turn", "role", "text").distinct()
    return distinct_messages.select(
        "conv_id",
        "turn",
        lit(0).alias("step"),
        lit("message").alias("kind"),
        _problems_column(),
        _json_column(role="role", text="text", type="'message'"),
    )


def _problems_column(**conditions: str) -> Column:
    labels = [when(expr(condition), name) for name, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>")).alias("problems")


def _json_column(**fields: str) -> Column:
    payload = struct(*(expr(fields[name]).alias(name) for name in sorted(fields)))
    return to_json(payload, {"ignoreNullFields": "true"}).alias("json")
