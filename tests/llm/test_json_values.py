"""Tests for JSON number normalisation and schema composition, using synthetic arguments."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from productlake.llm.json_values import parse_strictly, find_schema_violations
from tests.llm.made_up import documents
from tests.support.compare import assert_rows_equal


def test_numbers_are_normalised_to_canonical_form(spark):
    rng = random.Random(0)
    literals = [
        f"{rng.randint(-99, 99)}.{rng.randint(1, 999):03}e{rng.randint(-20, 20)}"
        for _ in range(200)
    ]
    expected = {text: f"{Decimal(text).normalize():f}" for text in literals}
    expected |= dict.fromkeys(["100", "100.0", "1e2", "1.00E+2", "1000e-1"], "100")
    expected |= {
        "1e7": "10000000",
        "0e999999999999": "0",
        "1e999": None,
        "01e2": None,
        "1e": None,
    }
    expected |= {"1e40": "1.0E40", f"1{'0' * 40}": "1.0E40"}
    expected |= {'{"1e2": [true, "a\\"1e2", -5e-1]}': '{"1e2":[true,"a\\"1e2",-0.5]}'}
    assert_rows_equal(
        documents(spark, enumerate(expected)).select(
            "text", F.to_json(parse_strictly("text"))
        ),
        expected.items(),
    )


def test_constants_compare_by_value_and_composed_schemas_are_validated(spark):
    properties = {
        "size": {"type": "integer", "enum": [100, 1e22]},
        "unit": {"anyOf": [{"const": "cm"}, {"type": "null"}]},
        "step": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 5}]},
        "name": {"allOf": [{"minLength": 2}, {"pattern": "^a"}]},
    }
    cases = {
        '{"size": 1e2, "unit": "cm", "step": 2, "name": "ab"}': [],
        f'{{"size": {10**22}, "unit": null, "step": 5.5}}': [],
        '{"size": 1e7, "unit": "m"}': ["enum:$.size", "anyOf:$.unit"],
        '{"step": 6, "name": "ba"}': ["oneOf:$.step", "allOf:$.name"],
    }
    violations = find_schema_violations(
        parse_strictly("text"), {"properties": properties}, exempt="nothing"
    )
    assert_rows_equal(
        documents(spark, enumerate(cases)).select("text", violations), cases.items()
    )
