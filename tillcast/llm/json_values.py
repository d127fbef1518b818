"""Strict parsing, schema validation and canonical serialization of the JSON in a tool call."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

# An argument `{"$result": "<call id>"}` references the result of another call, so it satisfies any schema.
RESULT_KEY = "$result"

# JSON Schema type names for each parsed Python type. An integer is also a number.
_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# JSON Schema bound keywords: the type each applies to, and the comparison that the value or its length must pass.
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    "anyOf",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_strict_json(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ValueError for malformed JSON and for ambiguous input: a duplicate key, a non-finite number, or an unpaired
    surrogate. Nesting too deep for Python's parser (thousands of levels) raises RecursionError.
    """
    value = json.loads(
        text,
        parse_float=_number,
        parse_constant=_number,
        object_pairs_hook=_build_unique_key_dict,
    )
    canonical(value).encode()
    return value


def canonical(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no whitespace, and only the escapes that JSON requires."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def find_referenced_calls(value: Any) -> set[str]:
    call_ids, level = set(), [value]
    while level:
        call_ids.update(node[RESULT_KEY] for node in level if _is_reference(node))
        level = [child for node in level for child in _children(node)]
    return call_ids


def check_schema(schema: Mapping | bool) -> None:
    """Reject a schema with keywords that `iter_violations` does not support, so arguments never pass unvalidated."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _VALIDATION_KEYWORDS
        - _BOUNDS.keys()
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", []),
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield each JSON Schema violation in the value, formatted as `<path>: <keyword>`."""
    if schema is False:
        yield f"{path}: unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = _TYPE_NAMES[type(value)]
    for keyword, constraint in schema.items():
        if not _satisfies_keyword(value, types, keyword, constraint):
            yield f"{path}: {keyword}"
    if "object" in types:
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", [])
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[key], subschema, f"{path}.{key}")
    if "array" in types:
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _satisfies_keyword(
    value: Any, types: set[str], keyword: str, constraint: Any
) -> bool:
    if keyword == "type":
        return not types.isdisjoint(
            [constraint] if isinstance(constraint, str) else constraint
        )
    if keyword in ("enum", "const"):
        allowed = parse_strict_json(
            json.dumps(constraint if keyword == "enum" else [constraint])
        )
        return canonical(value) in map(canonical, allowed)
    if keyword == "anyOf":
        return any(
            not any(iter_violations(value, subschema)) for subschema in constraint
        )
    if keyword == "pattern":
        return "string" not in types or re.search(constraint, value) is not None
    if keyword in _BOUNDS:
        applies_to, compare = _BOUNDS[keyword]
        return applies_to not in types or compare(
            value if applies_to == "number" else len(value), constraint
        )
    return True


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def _children(value: Any):
    return (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )


def _number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError("a number is not finite")
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _build_unique_key_dict(members: list[tuple[str, Any]]) -> dict:
    if len(value := dict(members)) < len(members):
        raise ValueError("a key is repeated")
    return value
