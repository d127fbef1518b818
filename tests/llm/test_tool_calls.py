"""Tests for tool-call formatting. All conversations are synthetic."""

import json
import random

import pytest

from tests.llm.corpora import as_if_large, with_conflicting_columns
from tillcast.llm import json_values
from tillcast.llm.queries import formatted_conversations
from tillcast.llm.tool_calls import TURN_COLUMNS, topological_sort, format_conversations
from tillcast.sources.tables import read_table, create_small_df

TOOL_SCHEMAS = {
    "add": {
        "properties": {"a": {"type": "integer"}, "b": {"maximum": 9}},
        "required": ["a"],
    }
}


def call(call_id, arguments='{"a": 1}', name="add") -> dict:
    return {"id": call_id, "name": name, "arguments": arguments}


def dependent_call(call_id: str, dependency_id: str) -> dict:
    return call(call_id, json.dumps({"a": {"$result": dependency_id}}))


def assistant_turn(*calls) -> tuple:
    return "assistant", None, list(calls), None


def tool_turn(call_id, text="2") -> tuple:
    return "tool", text, None, call_id


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, ", ".join(" ".join(item) for item in TURN_COLUMNS.items())
    ).coalesce(2)


# Case name -> (conversation turns, expected faults).
CASES = {
    "ordered": (
        [
            ("user", 'Sum "é"\n', None, None),
            assistant_turn(
                dependent_call("y", "x"), call("x", '{ "b": 2.0, "a": 1e1 }')
            ),
            tool_turn("y"),
            tool_turn("x"),
        ],
        [],
    ),
    "earlier turn": (
        [
            assistant_turn(call("x")),
            tool_turn("x"),
            assistant_turn(dependent_call("y", "x")),
            tool_turn("y"),
        ],
        [],
    ),
    "later turn": (
        [
            assistant_turn(dependent_call("y", "x")),
            tool_turn("y"),
            assistant_turn(call("x")),
            tool_turn("x"),
        ],
        ["unresolved_reference"],
    ),
    "no such call": (
        [assistant_turn(dependent_call("y", "z")), tool_turn("y")],
        ["unresolved_reference"],
    ),
    "cycle": (
        [
            assistant_turn(dependent_call("x", "y"), dependent_call("y", "x")),
            tool_turn("x"),
            tool_turn("y"),
        ],
        ["cyclic_reference"],
    ),
    "unanswered": ([assistant_turn(call("x"))], ["unanswered_call"]),
    "orphans": ([tool_turn("x"), tool_turn(None)], ["orphan_result"]),
    "early result": (
        [tool_turn("x"), assistant_turn(call("x"))],
        ["result_before_call"],
    ),
    "duplicates": (
        [assistant_turn(call("x"), call("x")), tool_turn("x"), tool_turn("x")],
        ["duplicate_call", "duplicate_result"],
    ),
    "unknown": (
        [assistant_turn(call("x", name="mul")), tool_turn("x")],
        ["unknown_tool"],
    ),
    "malformed": (
        [assistant_turn(call("x", "{a: 1")), tool_turn("x")],
        ["malformed_arguments"],
    ),
    "invalid": (
        [assistant_turn(call("x", '{"b": 10}')), tool_turn("x")],
        ["invalid_arguments add $.a: required", "invalid_arguments add $.b: maximum"],
    ),
    "deep": (
        [
            assistant_turn(call("x", '{"a": 1, "c": ' + "[" * 400 + "]" * 400 + "}")),
            tool_turn("x"),
        ],
        [],
    ),
    "bottomless": (
        [
            assistant_turn(call("x", '{"a": ' * 10**5 + "1" + "}" * 10**5)),
            tool_turn("x"),
        ],
        ["arguments_too_deep"],
    ),
    "null call": ([assistant_turn(None)], ["missing_id", "unknown_tool"]),
}


@pytest.fixture(scope="module")
def records(spark):
    rows = [
        (n, turn, *message)
        for n, (turns, _) in enumerate(CASES.values())
        for turn, message in enumerate(turns)
    ]
    with as_if_large(spark):
        return dict(
            zip(
                CASES,
                sorted(
                    format_conversations(
                        make_turns_df(spark, rows[::-1]), TOOL_SCHEMAS
                    ).collect()
                ),
                strict=True,
            )
        )


@pytest.mark.parametrize("case", CASES)
def test_reports_faults_and_preserves_all_messages(records, case):
    messages, faults = CASES[case]
    assert (records[case].faults, records[case].valid) == (faults, not faults)
    assert (
        len(json.loads(records[case].json)["messages"])
        == records[case].n_messages
        == len(messages)
    )


def test_serializes_calls_and_results_as_canonical_json_in_dependency_order(records):
    assert (records["ordered"].n_calls, records["ordered"].n_linked) == (2, 2)
    assert records["ordered"].json == (
        '{"messages":[{"content":"Sum \\"é\\"\\n","role":"user"},{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"a":10,"b":2},"id":"x","name":"add"},'
        '{"arguments":{"a":{"$result":"x"}},"id":"y","name":"add"}]},'
        '{"content":"2","role":"tool","tool_call_id":"x"},{"content":"2","role":"tool","tool_call_id":"y"}]}'
    )


def test_topological_sort_is_stable_and_reports_nodes_blocked_by_cycles():
    assert topological_sort([{2}, set(), {1}, set(), {5}, {4}, {4}]) == (
        [1, 2, 0, 3],
        [4, 5, 6],
    )


@pytest.mark.parametrize(
    "text", ['{"a": 1, "a": 2}', "NaN", "1e999", '"\\ud800"'], ids=len
)
def test_rejects_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse_strict_json(text)


@pytest.mark.parametrize(
    "value, schema, broken",
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"], "minLength": 2}, []),
        (True, {"enum": [1, "a"]}, ["$: enum"]),
        (1, {"const": 1.0}, []),
        ("ab", {"pattern": "^b", "maxLength": 1}, ["$: pattern", "$: maxLength"]),
        (
            [1, "x"],
            {"items": {"anyOf": [{"type": "number"}, {"type": "null"}]}},
            ["$[1]: anyOf"],
        ),
        (
            {"a": {"b": 1}},
            {"properties": {"a": {"additionalProperties": False}}},
            ["$.a.b: unexpected"],
        ),
    ],
)
def test_schema_violations_include_json_path(value, schema, broken):
    assert list(json_values.iter_violations(value, schema)) == broken


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        format_conversations(
            make_turns_df(spark, []), {"pick": {"properties": {"a": {"oneOf": []}}}}
        )


def test_plain_conversations_round_trip(spark, data_dir):
    turns_df = read_table(spark, data_dir, "conversations")
    actual = sorted(
        formatted_conversations(spark, data_dir)["conv_id", "json"].collect()
    )
    messages = [
        (conv_id, m["role"], m["content"])
        for conv_id, text in actual
        for m in json.loads(text)["messages"]
    ]
    assert messages == [
        (row.conv_id, row.role, row.text) for row in sorted(turns_df.collect())
    ]


def test_handles_edge_case_rows_and_fragments_oversized_conversations(spark):
    long_rows = [
        (1, 0, *assistant_turn(call("x"))),
        *[(1, n, "user", "", None, None) for n in range(1, 25)],
        (1, 25, *tool_turn("x")),
    ]
    tied_rows = [(2, 0, "user", str(n), None, None) for n in range(200)]
    null_id_rows = [(None, 1, "user", "long " * 200_000, [], None)] * 2 + [
        (None, None, None, None, None, None)
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, long_rows + tied_rows + null_id_rows),
        "message",
        "faults",
        "call_id",
    )
    actual = format_conversations(
        turns_df, TOOL_SCHEMAS, fragment_messages=10
    ).collect()
    assert all(row.valid for row in actual)
    fragments = sorted(
        (row.fragment, row.n_messages, row.n_linked)
        for row in actual
        if row.conv_id == 1
    )
    assert fragments == [(0, 11, 1), (1, 10, 0), (2, 5, 0)]
    assert [row.n_messages for row in actual if row.conv_id == 2] == [10] * 20
    (null_id_messages,) = [
        json.loads(row.json)["messages"] for row in actual if row.conv_id is None
    ]
    assert null_id_messages == [
        {"role": None, "content": None},
        {"role": "user", "content": "long " * 200_000},
    ]


def by_brute_force(said: list[tuple]) -> tuple[str, list[str]]:
    """Return the expected JSON and faults for a conversation's turns, assuming call IDs are unique."""
    call_positions = {
        tool_call["id"]: idx
        for idx, (_, _, calls, _) in enumerate(said)
        for tool_call in calls or []
    }
    result_positions = {
        call_id: idx
        for idx, (*_, call_id) in reversed(list(enumerate(said)))
        if call_id in call_positions
    }
    messages = []
    faults = (
        {"unanswered_call"}
        if call_positions.keys() - result_positions.keys()
        else set()
    )
    for idx, (role, text, calls, call_id) in enumerate(said):
        if role != "tool":
            pending, sorted_calls = [
                tool_call | {"arguments": json.loads(tool_call["arguments"])}
                for tool_call in calls or []
            ], []
            while pending:
                pending_refs = [
                    {"a": {"$result": tool_call["id"]}} for tool_call in pending
                ]
                sorted_calls.append(
                    next(
                        tool_call
                        for tool_call in pending
                        if tool_call["arguments"] not in pending_refs
                    )
                )
                pending.remove(sorted_calls[-1])
            messages.append(
                {"role": role, "content": text}
                | ({"tool_calls": sorted_calls} if sorted_calls else {})
            )
            results = [
                said[result_positions[tool_call["id"]]]
                for tool_call in sorted_calls
                if tool_call["id"] in result_positions
            ]
        elif result_positions.get(call_id) == idx:
            results = []
            faults |= {"result_before_call"} if idx < call_positions[call_id] else set()
        else:
            results = [said[idx]]
            faults.add(
                "duplicate_result" if call_id in call_positions else "orphan_result"
            )
        messages += [
            {"role": "tool", "content": result[1], "tool_call_id": result[3]}
            for result in results
        ]
    return json.dumps(
        {"messages": messages}, sort_keys=True, separators=(",", ":")
    ), sorted(faults)


def test_concatenated_fragments_match_brute_force_for_any_turn_numbering(spark):
    def generate_conversation(n_exchanges: int) -> list[tuple]:
        turns = []
        for n in range(n_exchanges):
            calls = [
                call(f"{n}a"),
                dependent_call(f"{n}b", f"{n}a"),
                dependent_call(f"{n}c", f"{n}b"),
            ][: rng.randint(0, 3)]
            turns += [
                ("user", f"question {n}", None, None),
                assistant_turn(*rng.sample(calls, len(calls))),
            ]
            for tool_call in calls + [call("lost")] * (rng.random() < 0.05):
                for result_idx in range(rng.choices([1, 0, 2], [30, 1, 1])[0]):
                    turns.insert(
                        rng.choices([len(turns), 0], [30, 1])[0],
                        tool_turn(tool_call["id"], str(result_idx)),
                    )
        return turns

    rng = random.Random(7)
    conversations = [
        generate_conversation(rng.choice([1, 2, 3, 30])) for _ in range(40)
    ]
    rows = [
        (n, (turn - 5) * 1000 ** (n % 3), *row)
        for n, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    with as_if_large(spark):
        actual = sorted(
            format_conversations(
                make_turns_df(spark, rows + rows[::3]),
                TOOL_SCHEMAS,
                fragment_messages=9,
            ).collect()
        )
    for conv_id, (expected_json, faults) in enumerate(
        map(by_brute_force, conversations)
    ):
        fragments = [row for row in actual if row.conv_id == conv_id]
        assert "".join(row.json for row in fragments) == expected_json and (
            len(fragments) == 1
        ) == ("question 9" not in expected_json)
        assert [(row.fragment, row.n_fragments, row.faults) for row in fragments] == [
            (fragment_idx, len(fragments), faults)
            for fragment_idx in range(len(fragments))
        ]


def test_duplicate_rows_do_not_change_output(spark, records):
    rows = [
        (n, turn, *message)
        for n, (turns, _) in enumerate(CASES.values())
        for turn, message in enumerate(turns)
    ]
    assert sorted(
        format_conversations(make_turns_df(spark, rows * 3), TOOL_SCHEMAS).collect()
    ) == list(records.values())


def test_empty_input(spark):
    assert format_conversations(make_turns_df(spark, []), TOOL_SCHEMAS).collect() == []
