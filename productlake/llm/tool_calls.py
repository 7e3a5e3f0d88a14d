"""Convert chat logs with tool calls into validated, ordered training steps using only DataFrame operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.expressions import let
from productlake.llm.json_values import (
    canonical,
    parse_strictly,
    find_schema_violations,
)
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import union_all
from productlake.operators.ordered import OrderedGroups, running_max, running_sum

CALLS_TYPE = "array<struct<id:string,name:string,arguments:string>>"
# An argument of this form references the result of the call with the given id.
RESULT_REFERENCE_PATTERN = r'\{"\$result":"([^"\\]*)"\}'
MESSAGE, CALL, NEED, RESULT = range(4)
CALL_KEY = ["conversation", "call_id", "use"]
STEP_COLUMNS = [
    "conversation.conv_id",
    "place.*",
    "side",
    "level",
    "index",
    "kind",
    "call_id",
    "tool",
    "errors",
    "json",
]


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per conversation step: ``conv_id, position, turn, kind, call_id, tool, errors, json``.

    ``messages`` has ``conv_id, turn, role, text``, the message's ``tool_calls`` (see ``CALLS_TYPE``) and the
    ``tool_call_id`` it responds to. ``tool_schemas`` maps each tool name to the JSON Schema of its arguments.
    A step is a ``message``, a ``call`` joined with its result, or a ``stray_result``. A result is matched to the
    latest call with the same id at or before its turn, so ids can be reused; a second result is a ``stray_result``.

    An argument ``{"$result": id}`` declares a dependency on another call. The calls in a message are sorted
    topologically, so each follows its dependencies. Invalid steps are kept and flagged in ``errors``:
    ``malformed_arguments``, ``unknown_tool``, schema violations as ``keyword:path``, ``missing_result``,
    ``unknown_reference`` for a call that has not been made yet, and ``cycle``. Calls in or downstream of a cycle
    come last in their message.

    Duplicate rows are removed, ties within a turn are broken by hash, and null turns sort first. Rows with a null
    ``conv_id`` form one conversation, null call ids never match, and null texts and roles become JSON nulls.
    A message with calls but no text produces only call steps. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    spark = messages.sparkSession
    content_cols = "role", "text", "tool_calls", "tool_call_id"
    # Struct equality treats null fields as equal, which makes joins on ids and turns null-safe.
    conversation_key = F.struct("conv_id")
    message_key = F.struct(
        "turn", F.xxhash64(F.to_json(F.struct(*content_cols))).alias("tie")
    )
    messages = messages.select(
        conversation_key.alias("conversation"),
        message_key.alias("place"),
        *content_cols,
    ).distinct()
    output_workspace = Workspace(spark)
    events = output_workspace.hold(_extract_events(messages, tool_schemas))
    with Workspace(spark) as temp_workspace:
        tool_steps = output_workspace.hold(
            _build_tool_steps(
                temp_workspace.hold(_number_call_uses(_build_tool_events(events)))
            )
        )
    steps = _build_message_steps(events).unionByName(tool_steps)
    ordered_groups = OrderedGroups(
        steps, ["conv_id"], ["turn", "tie", "side", "level", "index"]
    )
    numbered_steps = ordered_groups.running(steps, before={"position": running_sum()})
    return numbered_steps.select(
        "conv_id", "position", "turn", "kind", "call_id", "tool", "errors", "json"
    )


def _topological_levels(call_ids: Column, dependencies: Column) -> Column:
    """Compute each call's level within its message using Kahn's algorithm; null in or downstream of a cycle."""

    def assign_level(levels: Column, level: Column) -> Column:
        def mark_ready_calls(pending_ids: Column) -> Column:
            ready_levels = F.transform(
                dependencies,
                lambda call_deps: F.when(
                    ~F.arrays_overlap(call_deps, pending_ids), level
                ),
            )
            return F.zip_with(
                levels, ready_levels, lambda existing, new: F.coalesce(existing, new)
            )

        pending_ids = F.filter(
            call_ids,
            lambda call_id, index: call_id.isNotNull() & F.get(levels, index).isNull(),
        )
        return F.when(
            (level == 0) | F.array_contains(levels, level - 1),
            let(pending_ids, mark_ready_calls),
        ).otherwise(levels)

    iterations = F.transform(call_ids, lambda _, index: index)
    return F.aggregate(
        iterations,
        F.transform(call_ids, lambda _: F.lit(None).cast("int")),
        assign_level,
    )


def _extract_events(
    messages: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Explode each message in one pass: its text or result at ``index`` 0, then its calls with validated arguments."""

    def extract_dependencies(arguments: Column) -> Column:
        return F.regexp_extract_all(
            F.coalesce(F.to_json(arguments), F.lit("")), F.lit(RESULT_REFERENCE_PATTERN)
        )

    def build_call_plans(parsed: Column, dependencies: Column) -> Column:
        levels = _topological_levels(F.col("tool_calls.id"), dependencies).alias(
            "level"
        )
        return F.arrays_zip(
            F.col("tool_calls").alias("call"),
            parsed.alias("parsed"),
            dependencies.alias("needs"),
            levels,
        )

    arguments = F.transform("tool_calls.arguments", parse_strictly)
    plans = let(
        arguments,
        lambda parsed: let(
            F.transform(parsed, extract_dependencies),
            lambda deps: build_call_plans(parsed, deps),
        ),
    )
    plans = F.array_prepend(F.coalesce(plans, F.array()), None)
    event_type = F.expr(
        f"""CASE WHEN tool_call_id IS NOT NULL OR role <=> 'tool' THEN {RESULT}
            WHEN text <> '' OR coalesce(array_size(tool_calls), 0) = 0 THEN {MESSAGE} END AS side"""
    )
    exploded = messages.select(
        "*", event_type, F.posexplode(plans).alias("index", "plan")
    )
    exploded = exploded.filter("index > 0 OR side IS NOT NULL").select("*", "plan.*")
    errors = F.when(F.col("index") == 0, F.array()).when(
        F.isnull("parsed"), F.array(F.lit("malformed_arguments"))
    )
    for name, schema in tool_schemas.items():
        errors = errors.when(
            F.col("call.name") == name,
            find_schema_violations(F.col("parsed"), schema, RESULT_REFERENCE_PATTERN),
        )
    return exploded.withColumn(
        "errors", errors.otherwise(F.array(F.lit("unknown_tool")))
    ).selectExpr(
        "conversation",
        "place",
        "index",
        "level",
        "needs",
        "role",
        "errors",
        "call.name AS tool",
        f"if(index > 0, {CALL}, side) AS side",
        "if(index > 0, call.id, tool_call_id) AS call_id",
        f"CASE WHEN index > 0 THEN call.arguments WHEN side = {RESULT} THEN text END AS text",
        f"if(index = 0 AND side = {MESSAGE}, text, NULL) AS said",
    )


def _build_tool_events(events: DataFrame) -> DataFrame:
    """Return one row per call, result and dependency between calls."""
    dependencies = events.selectExpr(
        "conversation", "place", "index", f"{NEED} AS side", "explode(needs) AS call_id"
    )
    return union_all(
        [
            events.filter(F.col("side") != MESSAGE).drop("needs", "role", "said"),
            dependencies,
        ]
    )


def _number_call_uses(events: DataFrame) -> DataFrame:
    """Add ``use``, the occurrence number of the event's call id (0 if none), and ``is_open``, if it awaits a result."""
    order_cols = ["turn", "is_result", "tie", "side", "index"]
    events = events.selectExpr("*", "place.*", f"side = {RESULT} AS is_result")
    aggregates = {
        "calls": running_sum(f"int(side = {CALL})"),
        "latest": running_max(
            f"if(side = {NEED}, NULL, struct({', '.join(order_cols)}))"
        ),
    }
    aggregated = OrderedGroups(events, ["conversation", "call_id"], order_cols).running(
        events, before=aggregates
    )
    return aggregated.selectExpr(
        "* EXCEPT (calls, latest, turn, is_result, tie)",
        f"calls + int(side = {CALL}) AS use",
        f"call_id IS NOT NULL AND latest.side <=> {CALL} AS is_open",
    )


def _build_message_steps(events: DataFrame) -> DataFrame:
    message_cols = {
        "kind": F.lit("message"),
        "json": canonical(content=F.col("said"), role=F.col("role")),
    }
    return (
        events.filter(F.col("side") == MESSAGE)
        .withColumns(message_cols)
        .select(*STEP_COLUMNS)
    )


def _build_tool_steps(numbered_events: DataFrame) -> DataFrame:
    def to_variant(col_name: str) -> Column:
        return F.coalesce(parse_strictly(col_name), F.col(col_name).cast("variant"))

    event_type = F.col("side")
    matched_results = numbered_events.filter(
        (event_type == RESULT) & F.col("is_open")
    ).selectExpr(*CALL_KEY, "text AS result", "true AS answered")
    unresolved_refs = numbered_events.filter(
        (event_type == NEED) & (F.col("use") == 0)
    ).selectExpr("conversation", "place", "index", "true AS unmet")
    # Both joins use unique keys, so no conversation or call id causes skew.
    calls = numbered_events.filter(event_type == CALL).join(
        matched_results.hint("shuffle_hash"), CALL_KEY, "left"
    )
    calls = calls.join(
        unresolved_refs.distinct(), ["conversation", "place", "index"], "left"
    )
    link_errors = F.expr(
        """array(if(answered, NULL, 'missing_result'), if(unmet, 'unknown_reference', NULL),
            if(level IS NULL, 'cycle', NULL))"""
    )
    call_cols = {
        "kind": F.lit("call"),
        "level": F.coalesce("level", F.lit(2**31 - 1)),
        "errors": F.sort_array(F.array_union("errors", F.array_compact(link_errors))),
        "json": canonical(
            arguments=to_variant("text"),
            id=F.col("call_id"),
            name=F.col("tool"),
            result=to_variant("result"),
        ),
    }
    unmatched_cols = {
        "kind": F.lit("stray_result"),
        "errors": F.array(F.lit("stray_result")),
        "json": canonical(id=F.col("call_id"), result=to_variant("text")),
    }
    unmatched_results = numbered_events.filter(
        (event_type == RESULT) & ~F.col("is_open")
    )
    return (
        calls.withColumns(call_cols)
        .select(*STEP_COLUMNS)
        .unionByName(
            unmatched_results.withColumns(unmatched_cols).select(*STEP_COLUMNS)
        )
    )
