"""Strict JSON parsing and JSON Schema validation as column expressions over variants."""

import json
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from productlake.llm.expressions import let

# For each JSON Schema type, a regex matching the start of a value's canonical JSON.
TYPE_PATTERNS = {
    "array": r"\[",
    "boolean": "true|false",
    "integer": r"-?[0-9]+(\.0|\.[0-9]+E[0-9]{2,})?$",
    "null": "null",
    "number": "-?[0-9]",
    "object": r"\{",
    "string": '"',
}
SQL_TYPES = {
    "array": "array<variant>",
    "number": "double",
    "object": "map<string,variant>",
    "string": "string",
}
LIMIT_KEYWORDS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
# Whether each combinator is satisfied, given the number of matching subschemas and the total number.
COMBINATORS = {
    "allOf": lambda num_matched, total: num_matched == total,
    "anyOf": lambda num_matched, total: num_matched > 0,
    "oneOf": lambda num_matched, total: num_matched == 1,
}
VALIDATION_KEYWORDS = {
    "type",
    "const",
    "enum",
    "pattern",
    "items",
    "required",
    "properties",
    "additionalProperties",
}.union(COMBINATORS, *LIMIT_KEYWORDS.values())
ANNOTATION_KEYWORDS = {
    "$schema",
    "default",
    "description",
    "examples",
    "format",
    "title",
}
TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?|[-+.0-9eE]++|[^-+.0-9eE"]++'
SCIENTIFIC_NOTATION_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?[eE]([-+]?[0-9]+)\z"


def parse_strictly(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    Spark's parser ignores trailing content, so the text is also parsed wrapped in an array and in an object; no
    trailing content is valid in both. Spark also treats ``1e2`` and ``100`` as distinct, so exponents are expanded
    first. A number that overflows a double makes the text invalid.
    """

    def parse_single_value(json_text: Column) -> Column:
        in_array, in_object = (
            F.try_parse_json(F.concat(F.lit(prefix), json_text, F.lit(suffix)))
            for prefix, suffix in ("[]", ('{"":', "}"))
        )
        return F.when(
            in_array.isNotNull() & in_object.isNotNull(), F.try_parse_json(json_text)
        )

    text = F.col(text) if isinstance(text, str) else text
    expanded_text = F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), _expand_exponent
        ),
        "",
    )
    return let(
        F.when(text.rlike("[0-9][eE]"), expanded_text).otherwise(text),
        parse_single_value,
    )


def _expand_exponent(token: Column) -> Column:
    """Convert a number in scientific notation to plain decimal notation, leaving other tokens unchanged."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(token, SCIENTIFIC_NOTATION_PATTERN, group)
        for group in range(1, 5)
    )
    point_position = F.length(integer_part) + exponent.try_cast("int")
    zero = F.lit("0")
    digits = F.concat(
        F.repeat(zero, 1 - point_position),
        integer_part,
        fraction,
        F.repeat(zero, point_position),
    )
    decimal_text = F.overlay(
        digits, F.lit("."), F.greatest(point_position, F.lit(1)) + 1, 0
    )
    trimmed = F.regexp_replace(F.btrim(decimal_text, zero), r"\A\.", "0.")
    magnitude = F.abs(token.try_cast("double"))
    return (
        F.when(~token.rlike(SCIENTIFIC_NOTATION_PATTERN), token)
        .when(magnitude == 0, zero)
        .when(magnitude == float("inf"), "overflow")
        .otherwise(F.concat(sign, F.rtrim(trimmed, F.lit("."))))
    )


def canonical(**fields: Column) -> Column:
    """Serialise the fields as a compact JSON object with sorted keys, including the keys within any variant."""
    return F.to_json(
        F.struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def find_schema_violations(
    value: Column, schema: Mapping, exempt: str, path: str = "$"
) -> Column:
    """Return an array with a ``keyword:path`` entry for each schema rule that the variant violates.

    Missing values and values whose JSON matches the ``exempt`` pattern have no violations. Raises ValueError if the
    schema contains an unsupported keyword, so that no rule is silently ignored.
    """

    def build_typed_values(variant: Column, text: Column) -> Column:
        casts = (
            F.when(_matches_types(text, name), variant).cast(sql_type).alias(name)
            for name, sql_type in SQL_TYPES.items()
        )
        return F.struct(text.alias("text"), *casts)

    typed_struct = let(
        value,
        lambda variant: let(
            F.to_json(variant), lambda text: build_typed_values(variant, text)
        ),
    )
    return let(
        typed_struct,
        lambda typed_values: _evaluate_schema_rules(
            typed_values, _validate_schema(schema, path), exempt, path
        ),
    )


def _validate_schema(schema: Mapping, path: str) -> Mapping:
    if (
        unsupported_keywords := schema.keys()
        - VALIDATION_KEYWORDS
        - ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"The schema at {path} has keywords that cannot be checked: {', '.join(sorted(unsupported_keywords))}."
        )
    if empty_combinators := [
        keyword for keyword in COMBINATORS if not schema.get(keyword, True)
    ]:
        raise ValueError(
            f"The schema at {path} lists no schemas under {', '.join(empty_combinators)}."
        )
    return schema


def _to_canonical_json(value: object) -> Column:
    """Return the canonical JSON of a literal. Catalyst can constant-fold the expression if there is no exponent."""
    text = json.dumps(value)
    return F.to_json(
        parse_strictly(F.lit(text))
        if re.search("[0-9][eE]", text)
        else F.parse_json(F.lit(text))
    )


def _matches_types(text: Column, *types: str) -> Column:
    return text.rlike(f"^(?:{'|'.join(TYPE_PATTERNS[name] for name in types)})")


def _evaluate_schema_rules(
    typed_values: Column, schema: Mapping, exempt: str, path: str
) -> Column:
    """Return the violations of a value given as a struct of its JSON ``text`` and its matching ``SQL_TYPES`` cast."""
    text = typed_values["text"]
    fields = typed_values["object"]
    items = typed_values["array"]
    string = typed_values["string"]
    measures = {
        "number": typed_values["number"],
        "string": F.length(string),
        "array": F.array_size(items),
    }
    properties = schema.get("properties", {})
    additional_properties = schema.get("additionalProperties", True)
    extra_fields = F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))

    violation_conditions = {
        f"required:{path}.{name}": ~F.map_contains_key(fields, name)
        for name in schema.get("required", ())
    }
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        violation_conditions[f"type:{path}"] = ~_matches_types(text, *types)
    if "enum" in schema:
        violation_conditions[f"enum:{path}"] = ~text.isin(
            [_to_canonical_json(enum_value) for enum_value in schema["enum"]]
        )
    if "const" in schema:
        violation_conditions[f"const:{path}"] = text != _to_canonical_json(
            schema["const"]
        )
    for keyword in sorted(COMBINATORS.keys() & schema.keys()):
        matches = [
            F.size(
                _evaluate_schema_rules(
                    typed_values, _validate_schema(subschema, path), exempt, path
                )
            )
            == 0
            for subschema in schema[keyword]
        ]
        num_matched = sum((is_match.cast("int") for is_match in matches), F.lit(0))
        violation_conditions[f"{keyword}:{path}"] = ~COMBINATORS[keyword](
            num_matched, len(matches)
        )
    if "pattern" in schema:
        violation_conditions[f"pattern:{path}"] = ~string.rlike(schema["pattern"])
    if additional_properties is False:
        violation_conditions[f"additionalProperties:{path}"] = F.size(extra_fields) > 0
    for json_type, (min_keyword, max_keyword) in LIMIT_KEYWORDS.items():
        if min_keyword in schema:
            violation_conditions[f"{min_keyword}:{path}"] = (
                measures[json_type] < schema[min_keyword]
            )
        if max_keyword in schema:
            violation_conditions[f"{max_keyword}:{path}"] = (
                measures[json_type] > schema[max_keyword]
            )

    def find_element_violations(
        values: Column, subschema: Mapping, path_suffix: str
    ) -> Column:
        violations = F.flatten(
            F.transform(
                values,
                lambda element: find_schema_violations(
                    element, subschema, exempt, path + path_suffix
                ),
            )
        )
        return F.coalesce(violations, F.array())

    violation_arrays = [
        F.array_compact(
            F.array(
                *(
                    F.when(condition, label)
                    for label, condition in violation_conditions.items()
                )
            )
        ).cast("array<string>")
    ]
    violation_arrays += [
        find_schema_violations(fields[name], subschema, exempt, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        violation_arrays.append(find_element_violations(items, schema["items"], "[]"))
    if isinstance(additional_properties, Mapping):
        violation_arrays.append(
            find_element_violations(
                F.map_values(extra_fields), additional_properties, ".*"
            )
        )
    return F.when(~text.rlike(f"^{exempt}$"), F.concat(*violation_arrays)).otherwise(
        F.array()
    )
