"""JSON Schema validation using Spark SQL expressions over VARIANT values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Annotation keywords, which do not affect validation.
_ANNOTATIONS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Patterns that identify each type by the first character of its canonical JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": r'^"',
    "number": r"^[-\d]",
    "boolean": r"^[tf]",
    "null": r"^n",
}


def parse_json(text: Column) -> Column:
    """Parse text as a VARIANT; return null unless it is one JSON value with no duplicate keys.

    ``to_json`` serializes it canonically: sorted keys, no whitespace, normalized string escapes.
    """
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = xxhash64(text)
    pair = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    parsed = array(try_variant_get(pair, "$", "array<variant>"))
    return transform(parsed, lambda values: _first_of_two(values, sentinel))[0]


def schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a ``"path: keyword"`` array of the rules a VARIANT violates; empty for SQL null.

    Supports type, enum, const, anyOf, properties, required, additionalProperties, items, pattern,
    and bounds on numbers, lengths and sizes. Any other non-annotation keyword raises ValueError.
    """
    json_text = to_json(value)

    def cast_if_type(json_type: str, sql_type: str) -> Column:
        return when(
            json_text.rlike(_TYPE_PATTERNS[json_type]),
            try_variant_get(value, "$", sql_type),
        )

    fields = cast_if_type("object", "map<string, variant>")
    items = cast_if_type("array", "array<variant>")
    string = cast_if_type("string", "string")
    number = cast_if_type("number", "double")
    extra_fields = map_filter(
        fields, lambda name, _: ~name.isin(list(schema.get("properties", ())))
    )
    has_no_extra_fields = size(extra_fields) == 0

    def has_type(json_type: str) -> Column:
        return (
            (number % 1).eqNullSafe(0)
            if json_type == "integer"
            else json_text.rlike(_TYPE_PATTERNS[json_type])
        )

    def equals(constant: object) -> Column:
        return json_text == to_json(F.parse_json(lit(json.dumps(constant))))

    validators = {
        "type": lambda types: _any(
            map(has_type, [types] if isinstance(types, str) else types)
        ),
        "const": equals,
        "enum": lambda constants: _any(map(equals, constants)),
        "anyOf": lambda subschemas: _any(
            size(schema_violations(value, s)) == 0 for s in subschemas
        ),
        "required": lambda names: ~_any(
            ~map_contains_key(fields, name) for name in names
        ),
        "additionalProperties": lambda allowed: lit(allowed)
        | extra_fields.isNull()
        | has_no_extra_fields,
        "minimum": lambda bound: number >= bound,
        "maximum": lambda bound: number <= bound,
        "exclusiveMinimum": lambda bound: number > bound,
        "exclusiveMaximum": lambda bound: number < bound,
        "minLength": lambda bound: length(string) >= bound,
        "maxLength": lambda bound: length(string) <= bound,
        "pattern": string.rlike,
        "minItems": lambda bound: array_size(items) >= bound,
        "maxItems": lambda bound: array_size(items) <= bound,
    }

    def validate_elements(values: Column, subschema: Mapping, subpath: str) -> Column:
        nested = flatten(
            transform(values, lambda x: schema_violations(x, subschema, subpath))
        )
        return coalesce(array_distinct(nested), array())

    violations = [array().cast("array<string>")]
    for keyword, rule in schema.items():
        if keyword == "properties":
            # Wrap each field in an array to reference it once, so nesting doesn't multiply expressions.
            violations += [
                validate_elements(array(fields[name]), rule[name], f"{path}.{name}")
                for name in rule
            ]
        elif keyword == "items":
            violations.append(validate_elements(items, rule, f"{path}[*]"))
        elif keyword == "additionalProperties" and isinstance(rule, Mapping):
            violations.append(
                validate_elements(map_values(extra_fields), rule, f"{path}.*")
            )
        elif keyword in validators:
            # A rule for a different type evaluates to null, which does not count as a violation.
            is_violated = value.isNotNull() & ~validators[keyword](rule)
            violations.append(
                when(is_violated, array(lit(f"{path}: {keyword}"))).otherwise(array())
            )
        elif keyword not in _ANNOTATIONS:
            raise ValueError(f"the keyword {keyword} at {path} is not supported")
    return concat(*violations)


def _first_of_two(values: Column, sentinel: Column) -> Column:
    has_sentinel = try_variant_get(get(values, 1), "$", "bigint") == sentinel
    return when(has_sentinel & (size(values) == 2), get(values, 0))


def _any(conditions: Iterable[Column]) -> Column:
    result = lit(False)
    for condition in conditions:
        result |= condition
    return result
