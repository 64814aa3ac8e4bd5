"""Strict parsing, schema validation and canonical serialization of tool call JSON."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from typing import Any

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Keyword -> (applicable types, function that measures the value, comparison against the limit).
_LIMIT_KEYWORDS: dict[str, tuple[tuple[type, ...], Callable, Callable]] = {
    "minimum": ((int, float), operator.pos, operator.ge),
    "maximum": ((int, float), operator.pos, operator.le),
    "minLength": ((str,), len, operator.ge),
    "maxLength": ((str,), len, operator.le),
    "minItems": ((list,), len, operator.ge),
    "maxItems": ((list,), len, operator.le),
    "pattern": ((str,), str, lambda text, pattern: re.search(pattern, text)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_ANNOTATION_KEYWORDS = {
    "title",
    "description",
    "default",
    "examples",
    "format",
    "$schema",
}

Schema = Mapping[str, Any] | bool


def parse(text: str) -> Any:
    """Parse one JSON value, raising `ValueError` on duplicate keys or non-finite numbers."""
    return json.loads(
        text,
        object_pairs_hook=_parse_object,
        parse_float=_parse_number,
        parse_constant=_parse_number,
    )


def canonical(value: Any) -> str:
    """Serialize per RFC 8785 (sorted keys, no whitespace, shortest numbers). Integers stay exact."""
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(f"{canonical(key)}:{canonical(value[key])}" for key in keys)
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float):
        digits = Decimal(repr(value + 0.0)).normalize()
        return format(digits, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e")
    return json.dumps(value, ensure_ascii=False)


def check_schema(schema: Schema) -> None:
    """Raise `ValueError` if the schema uses a keyword that `iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    unsupported = (
        schema.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
        - _LIMIT_KEYWORDS.keys()
    )
    if unsupported:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    direct_subschemas = [
        schema[keyword]
        for keyword in ("items", "additionalProperties")
        if keyword in schema
    ]
    for subschema in (
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
        *direct_subschemas,
    ):
        check_schema(subschema)


def iter_violations(
    value: Any, schema: Schema, is_placeholder: Callable[[Any], bool], path: str = "$"
) -> Iterator[str]:
    """Yield a message with the path and cause of each violation. Placeholders match any type."""
    if schema is False:
        yield f"{path} is not allowed"
    if isinstance(schema, bool) or is_placeholder(value):
        return
    yield from (
        f"{path} breaks {keyword}" for keyword in _violated_keywords(value, schema)
    )
    options = schema.get("anyOf", [True])
    if all(any(iter_violations(value, option, is_placeholder)) for option in options):
        yield f"{path} breaks anyOf"
    if isinstance(value, list):
        for idx, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), is_placeholder, f"{path}[{idx}]"
            )
    if isinstance(value, dict):
        missing = (key for key in schema.get("required", ()) if key not in value)
        yield from (f"{path}.{key} is missing" for key in missing)
        for key, member in value.items():
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(
                member, subschema, is_placeholder, f"{path}.{key}"
            )


def _violated_keywords(value: Any, schema: Mapping[str, Any]) -> Iterator[str]:
    type_names = schema.get("type", list(_JSON_TYPES))
    if not any(
        type(value) in _JSON_TYPES[name]
        for name in ([type_names] if type(type_names) is str else type_names)
    ):
        yield "type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    for keyword, (types, measure, satisfies) in _LIMIT_KEYWORDS.items():
        applies = keyword in schema and type(value) in types
        if applies and not satisfies(measure(value), schema[keyword]):
            yield keyword


def _parse_object(members: list[tuple[str, Any]]) -> dict:
    obj = dict(members)
    if len(obj) < len(members):
        raise ValueError("An object repeats a name")
    return obj


def _parse_number(digits: str) -> int | float:
    number = float(digits)
    if not math.isfinite(number):
        raise ValueError(f"{digits} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
