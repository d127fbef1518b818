"""Serialise tool-use chat transcripts as canonical JSON, validating each call and linking it to its result."""

import heapq
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm import json_values
from tillcast.llm.documents import materialize_lookup
from tillcast.operators.ranking import with_rank
from tillcast.sources.scratch import releases_scratch, stored

TURN_COLUMNS = {
    "conv_id": "long",
    "turn": "long",
    "role": "string",
    "text": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
    "tool_call_id": "string",
}
# A message is identified within its turn by a content hash, and a call within its message by its rank.
CALL_KEY = ["conv_id", "turn", "message", "rank"]
_CALLS_SCHEMA = (
    "conv_id long, turn long, message long, rank int, call_id string, body string, faults array<string>, "
    "outer_references array<string>"
)
_MESSAGE, _CALL, _RESULT, _FAULT = range(4)
ROWS_PER_SLICE = 256


@releases_scratch
def format_conversations(
    turns: DataFrame, tools: Mapping[str, Mapping], fragment_messages: int = 512
) -> DataFrame:
    """Link calls to results by id, order and validate the calls, and serialise each conversation as JSON.

    `turns` must have the `TURN_COLUMNS`; the last two are optional. A row with the role `tool` is the result of the
    call referenced by its `tool_call_id`. `tools` maps each tool name to the JSON Schema of its arguments.

    Messages are ordered by turn. Calls within a message are topologically sorted, so each comes after the calls whose
    results it uses, and otherwise keep their input order. Their results follow the message in the same order,
    regardless of where they were logged.

    Returns `conv_id`, `fragment` (zero-based), `n_fragments`, `json`, the fragment's `n_messages`, `n_calls` and
    `n_linked` (linked results), the conversation's sorted `faults`, and `valid` (true if there are no faults). Faults
    never cause rows to be dropped. Each conversation is one row, unless it has more than `fragment_messages` messages,
    excluding linked results. It is then split into fragments so that no task has to hold all of it; concatenating their
    `json` in order gives the full canonical text.

    Only the relative order of turn numbers matters. Identical rows are deduplicated, and distinct rows with the same
    turn number are ordered by content hash. Null turns sort first, a null role or text is serialised as null, texts are
    never truncated, and rows with a null `conv_id` form one conversation. If calls or results share an id, the first is
    linked and the rest are reported as faults. Extra columns are ignored, and empty input produces empty output.
    """
    for schema in tools.values():
        json_values.check_schema(schema)
    messages = _prepare_messages(turns)
    is_result = F.col("role").eqNullSafe("tool")
    calls = stored(_validate_calls(messages.where(~is_result), tools), "tool-calls")
    results = messages.where(is_result).withColumnRenamed("tool_call_id", "call_id")
    links = _link_calls_to_results(calls, results)

    message_key = F.struct("turn", "message")
    is_linked = F.col("call").isNotNull() & (message_key == F.col("result"))
    result_faults = _fault_array(
        orphan_result=F.col("call").isNull(),
        duplicate_result=F.col("call").isNotNull() & ~is_linked,
        result_before_call=is_linked & (F.col("turn") < F.col("call.turn")),
        calls_in_result=F.size("tool_calls") > 0,
    )
    message_position = F.struct("turn", "message", F.lit(0).alias("rank"))
    result_position = F.when(is_linked, F.col("call")).otherwise(message_position)
    linked_results = _null_safe_hash_join(results, links, ["conv_id", "call_id"])
    call_position = F.struct(*CALL_KEY[1:])
    call_faults = F.concat("faults", _fault_array(missing_id=F.col("call_id").isNull()))
    entries = (
        _to_entries(
            messages.where(~is_result),
            _MESSAGE,
            message_position,
            F.array(),
            "role",
            "text",
        )
        .union(_to_entries(calls, _CALL, call_position, call_faults, "call_id", "body"))
        .union(
            _to_entries(
                linked_results,
                _RESULT,
                result_position,
                result_faults,
                "call_id",
                "text",
            )
        )
        .union(
            _to_entries(
                _find_link_faults(calls, links), _FAULT, call_position, F.array("fault")
            )
        )
    )
    return _records(entries, messages, fragment_messages)


def topological_sort(dependencies: list[set[int]]) -> tuple[list[int], list[int]]:
    """Return the topological order (Kahn's algorithm, lowest ready index first) and the nodes blocked by a cycle."""
    in_degree = [len(node_dependencies) for node_dependencies in dependencies]
    dependants = [[] for _ in dependencies]
    for node, node_dependencies in enumerate(dependencies):
        for dependency in node_dependencies:
            dependants[dependency].append(node)
    ready = [node for node, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for node in dependants[order[-1]]:
            in_degree[node] -= 1
            if not in_degree[node]:
                heapq.heappush(ready, node)
    return order, [node for node, degree in enumerate(in_degree) if degree]


def _prepare_messages(turns: DataFrame) -> DataFrame:
    missing_columns = {
        name: F.lit(None)
        for name in ("tool_calls", "tool_call_id")
        if name not in turns.columns
    }
    typed_turns = turns.withColumns(missing_columns).to(
        StructType.fromDDL(", ".join(" ".join(field) for field in TURN_COLUMNS.items()))
    )
    # Hash the JSON rather than the raw values, so the hash reflects which fields are null.
    return typed_turns.withColumn(
        "message",
        F.xxhash64(F.to_json(F.struct("role", "text", "tool_calls", "tool_call_id"))),
    )


def _validate_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per call with its rank, canonical JSON, own faults and references to calls in other messages."""
    schema = to_arrow_schema(StructType.fromDDL(_CALLS_SCHEMA))

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_SLICE):
                rows = batch.slice(start, ROWS_PER_SLICE).to_pylist()
                calls = [
                    row | call
                    for row in rows
                    for call in _order_calls(row["tool_calls"], tools)
                ]
                yield pa.RecordBatch.from_pylist(calls, schema)

    messages_with_calls = messages.where(F.size("tool_calls") > 0).select(
        *CALL_KEY[:3], "tool_calls"
    )
    return messages_with_calls.mapInArrow(validate_batches, _CALLS_SCHEMA)


def _order_calls(
    raw_calls: list[dict | None], tools: Mapping[str, Mapping]
) -> Iterator[dict]:
    calls = [_validate_call(call or {}, tools) for call in raw_calls]
    index_by_id = {
        call["call_id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    order, blocked = topological_sort(
        [
            {index_by_id[call_id] for call_id in call["uses"] & index_by_id.keys()}
            for call in calls
        ]
    )
    for rank, index in enumerate(order + blocked):
        call = calls[index]
        faults = call["faults"] + (["cyclic_reference"] if rank >= len(order) else [])
        yield call | {
            "rank": rank,
            "faults": faults,
            "outer_references": sorted(call["uses"] - index_by_id.keys()),
        }


def _validate_call(call: dict, tools: Mapping[str, Mapping]) -> dict:
    """Validate a call against its tool's schema and serialise it as canonical JSON.

    Arguments that are not a JSON object are kept as raw text. Null or blank arguments are treated as an empty object.
    """
    name = call.get("name")
    raw_arguments = call.get("arguments") or ""
    faults = [] if name in tools else ["unknown_tool"]
    try:
        arguments, fault = (
            json_values.parse_strict_json(raw_arguments.strip() or "{}"),
            "malformed_arguments",
        )
        arguments_json = json_values.canonical(arguments)
    except (ValueError, RecursionError) as error:
        arguments, fault = None, (
            "malformed_arguments"
            if isinstance(error, ValueError)
            else "arguments_too_deep"
        )
    if not isinstance(arguments, dict):
        arguments, arguments_json, faults = (
            raw_arguments,
            json_values.canonical(raw_arguments),
            [*faults, fault],
        )
    elif name in tools:
        faults = [
            f"invalid_arguments {name} {violation}"
            for violation in json_values.iter_violations(arguments, tools[name])
        ]
    body = f'{{"arguments":{arguments_json},{json_values.canonical({"id": call.get("id"), "name": name})[1:]}'
    return {
        "call_id": call.get("id"),
        "body": body,
        "faults": faults,
        "uses": json_values.find_referenced_calls(arguments),
    }


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the positions of the first `call` and `result`, and an `is_reused` flag, per conversation and call id."""
    occurrences = calls.select(
        "conv_id", "call_id", F.struct(*CALL_KEY[1:]).alias("call")
    ).unionByName(
        results.select(
            "conv_id", "call_id", F.struct("turn", "message").alias("result")
        ),
        allowMissingColumns=True,
    )
    first_positions = [F.min(name).alias(name) for name in ("call", "result")]
    is_reused = (F.max("call") != F.min("call")).alias("is_reused")
    by_call_id = occurrences.where(F.col("call_id").isNotNull()).groupBy(
        "conv_id", "call_id"
    )
    return stored(by_call_id.agg(*first_positions, is_reused), "tool-links")


def _find_link_faults(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per `CALL_KEY` and `fault` detected by linking. Call bodies are excluded from these joins."""
    position = F.struct(*CALL_KEY[1:])
    join_key = F.struct("conv_id", "call_id").alias("key")
    unanswered = links.where(F.col("result").isNull()).select("conv_id", "call.*")
    reused_ids = materialize_lookup(
        links.where("is_reused").select(join_key, "call"),
        "reused-ids",
        64 + F.octet_length("key.call_id"),
    )
    duplicates = (
        calls.select(*CALL_KEY, join_key)
        .join(reused_ids, "key")
        .where(position != F.col("call"))
    )
    references = calls.select(*CALL_KEY, F.explode("outer_references").alias("call_id"))
    unresolved = _null_safe_hash_join(references, links, ["conv_id", "call_id"]).where(
        F.col("call").isNull() | (F.col("call") > position)
    )
    calls_by_fault = {
        "unanswered_call": unanswered,
        "duplicate_call": duplicates,
        "unresolved_reference": unresolved,
    }
    return reduce(
        DataFrame.union,
        [
            df.select(*CALL_KEY, F.lit(fault).alias("fault"))
            for fault, df in calls_by_fault.items()
        ],
    )


def _null_safe_hash_join(
    df: DataFrame, lookup: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join to a lookup table with one row per key, treating null keys as equal."""
    join_key = F.struct(*keys).alias("key")
    lookup = lookup.select("*", join_key).drop(*keys).hint("shuffle_hash")
    return df.select("*", join_key).join(lookup, "key", "left").drop("key")


def _fault_array(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(
            *[F.when(condition, F.lit(name)) for name, condition in conditions.items()]
        )
    )


def _to_entries(
    df: DataFrame,
    kind: int,
    position: Column,
    faults: Column,
    label_col: str = "",
    text_col: str = "",
) -> DataFrame:
    """Convert rows to entry structs that sort by the turn and message of `position`, then by kind and rank."""
    entry = F.struct(
        position["turn"].alias("turn"),
        position["message"].alias("message"),
        F.lit(kind).alias("kind"),
        position["rank"].alias("rank"),
        (F.col(label_col) if label_col else F.lit("")).alias("label"),
        (F.col(text_col) if text_col else F.lit("")).alias("text"),
        (position["message"] != F.col("message")).alias("is_moved"),
        faults.cast("array<string>").alias("faults"),
    )
    return df.select("conv_id", entry.alias("entry"))


def _records(
    entries: DataFrame, messages: DataFrame, fragment_messages: int
) -> DataFrame:
    conversation_key = F.struct("conv_id").alias("conversation")
    oversized_counts = (
        messages.groupBy(conversation_key)
        .count()
        .where(F.col("count") > fragment_messages)
    )
    long_conversations = materialize_lookup(
        oversized_counts.drop("count"), "long-conversations", 16
    )
    entries = entries.select(conversation_key, "entry")
    unfragmented = entries.join(long_conversations, "conversation", "left_anti")
    records = _serialise_fragments(
        unfragmented.withColumns(
            {"fragment": F.lit(0).cast("long"), "n_fragments": F.lit(1).cast("long")}
        )
    )
    if not long_conversations.isEmpty():
        fragmented = _assign_fragments(
            stored(
                entries.join(long_conversations, "conversation").distinct(),
                "long-entries",
            ),
            fragment_messages,
        )
        records = records.unionByName(
            _with_conversation_faults(
                stored(_serialise_fragments(fragmented), "fragments")
            )
        )
    return records.select(
        "conversation.*", *records.columns[1:], (F.size("faults") == 0).alias("valid")
    )


def _assign_fragments(entries: DataFrame, fragment_messages: int) -> DataFrame:
    """Rank messages with a range-partitioned sort and split each conversation every `fragment_messages` messages."""
    entries = entries.withColumn("place", F.struct("entry.turn", "entry.message"))
    ranked_positions = with_rank(
        entries.select("conversation", "place").distinct(),
        ["conversation", "place"],
        "number",
    )
    n_fragments = F.ceil(F.count("*") / fragment_messages).alias("n_fragments")
    extents = materialize_lookup(
        ranked_positions.groupBy("conversation").agg(
            F.min("number").alias("first"), n_fragments
        ),
        "extents",
        16,
    )
    ranked_entries = entries.join(
        ranked_positions.join(extents, "conversation"), ["conversation", "place"]
    )
    return ranked_entries.withColumn(
        "fragment", F.floor((F.col("number") - F.col("first")) / fragment_messages)
    )


def _with_conversation_faults(fragments: DataFrame) -> DataFrame:
    exploded_faults = fragments.select(
        "conversation", F.explode_outer("faults").alias("fault")
    )
    faults = exploded_faults.groupBy("conversation").agg(
        F.sort_array(F.collect_set("fault")).alias("faults")
    )
    faults = materialize_lookup(
        faults,
        "conversation-faults",
        F.octet_length(F.array_join("faults", " " * 16)) + 48,
    )
    return fragments.drop("faults").join(faults, "conversation")


def _serialise_fragments(entries: DataFrame) -> DataFrame:
    @F.arrow_udf("string")
    def serialise_entries(records: pa.Array) -> pa.Array:
        return pa.array(
            [_serialise_messages(record.as_py()) for record in records], pa.string()
        )

    def count_entries(predicate) -> Column:
        return F.size(F.filter("entries", predicate)).cast("long")

    json_prefix = F.when(F.col("fragment") == 0, '{"messages":[').otherwise(",")
    json_suffix = F.when(F.col("fragment") == F.col("n_fragments") - 1, "]}").otherwise(
        ""
    )
    fragment_key = ["conversation", "fragment", "n_fragments"]
    return (
        entries.groupBy(*fragment_key)
        .agg(F.sort_array(F.collect_set("entry")).alias("entries"))
        .select(
            *fragment_key,
            F.concat(json_prefix, serialise_entries("entries"), json_suffix).alias(
                "json"
            ),
            count_entries(lambda entry: entry["kind"].isin(_MESSAGE, _RESULT)).alias(
                "n_messages"
            ),
            count_entries(lambda entry: entry["kind"] == _CALL).alias("n_calls"),
            count_entries(lambda entry: entry["is_moved"]).alias("n_linked"),
            F.sort_array(F.array_distinct(F.flatten("entries.faults"))).alias("faults"),
        )
    )


def _serialise_messages(entries: list[dict]) -> str:
    """Serialise entries as comma-separated JSON messages.

    Calls can be appended verbatim because they are already canonical JSON and `tool_calls` sorts last in a message.
    """
    messages: list[tuple[dict, list[str]]] = []
    for entry in entries:
        if entry["kind"] == _MESSAGE:
            messages.append(({"role": entry["label"], "content": entry["text"]}, []))
        elif entry["kind"] == _CALL:
            messages[-1][1].append(entry["text"])
        elif entry["kind"] == _RESULT:
            messages.append(
                (
                    {
                        "role": "tool",
                        "tool_call_id": entry["label"],
                        "content": entry["text"],
                    },
                    [],
                )
            )
    serialised = (
        (json_values.canonical(fields), ",".join(calls)) for fields, calls in messages
    )
    return ",".join(
        f'{text[:-1]},"tool_calls":[{calls}]}}' if calls else text
        for text, calls in serialised
    )
