"""Edge-case tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from productlake.functions import periods, shop, text
from productlake.functions.trigrams import trigrams
from productlake.sources.currencies import default_currency_symbols
from productlake.sources.feeds import Dataset
from tests.support.compare import assert_rows_equal, collect_rows, settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def check_cases(expression, cases, sql_type="string"):
        input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("raw"))
        result = input_df.withColumn("value", F.col("raw").cast(sql_type)).select(
            "raw", expression("value")
        )
        assert_rows_equal(result, cases.items())

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield check_cases


def test_extracts_price_amount_and_currency_symbol(check):
    cases = {
        "$267.83": (267.83, "$"),
        "267.83": (267.83, "$"),
        "267": (267.0, "$"),
        "1,234.56\xa0€": (1234.56, "€"),
        "руб.100": (100.0, "руб."),
        "DKr.99.50": (99.5, "DKr."),
        "\nS/.\n7\n.5 ": (7.5, "S/."),
        "$5 - $7": (5.0, "$ - $7"),
        "0": (0.0, "$"),
        "sold out": (None, None),
        "": (None, None),
        None: (None, None),
    }
    check(
        lambda value: F.struct(
            shop.extract_price_amount(value), shop.extract_currency_symbol(value)
        ),
        cases,
    )
    check(
        lambda value: shop.extract_currency_symbol(value, default="€"),
        {"5": "€", "£5": "£"},
    )


def test_extracts_ids_from_urls(check):
    cases = {
        "/basic_phones/pp_3.html": "pp_3",
        "pp_12/": "pp_12",
        "/lamps-c_7/2.html": "c_7",
        "/pp_3": None,
        "/PP_3/": None,
        None: None,
    }
    check(shop.entity_id, cases)
    check(
        shop.file_stem,
        {
            "/a/pp_3.html": "pp_3",
            "/a/b.html?v=1.5": "b.html?v=1",
            "x.y": "x",
            "/a.b/c": None,
            "/.html": None,
        },
    )


def test_parses_review_timestamps(check):
    valid_cases = {
        "Nov 5,2018": datetime(2018, 11, 5),
        "\n NOV 05,2018 9:8:07\xa0": datetime(2018, 11, 5, 9, 8, 7),
        "mar 10,2024 02:30:00": datetime(2024, 3, 10, 2, 30),
        "Feb 29,2024": datetime(2024, 2, 29),
    }
    invalid_inputs = [
        "Feb 29,2023",
        "Nov 5, 2018",
        "November 5,2018",
        "Nov 5,18",
        "Nov 5,2018 9:08",
        "Nov 5,2018 23:59:60",
        "2018-11-05",
        "",
        None,
    ]
    check(shop.review_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_numbers(check):
    invalid_cases = dict.fromkeys(
        ["", " 4", "4\n", "-4", "+4", "1e3", "4,5", "4.", ".5", "٤", "NaN", None]
    )
    check(
        text.whole_number,
        {"007": 7, "2147483647": 2**31 - 1, "2147483648": None, "4.5": None}
        | invalid_cases,
    )
    check(lambda value: text.whole_number(value, max_digits=2), {"99": 99, "099": None})
    check(text.decimal_number, {"4": 4.0, "4.5": 4.5} | invalid_cases)
    check(text.digits_of, {"1,204 reviews (3 new)": "12043", "none": ""})


def test_text_functions_handle_unicode(check):
    check(
        text.trimmed,
        {
            "\N{IDEOGRAPHIC SPACE}\t a b\xa0\r\n": "a b",
            " ": "",
            "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        },
    )
    check(text.has_letter, {"é": True, "日": True, "12 !🙂": False, None: False})
    check(lambda value: text.head(value, 2), {"🙂🙂🙂": "🙂🙂", "a": "a"})
    check(
        trigrams,
        {"a🙂\nb": ["a🙂\n", "🙂\nb"], "aaaa": ["aaa", "aaa"], "ab": [], None: None},
    )


def test_timestamp_truncation_ignores_dst_gap(check):
    check(
        periods.hour_start,
        {"2024-03-10 02:59:59.9": datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    check(
        periods.month_start,
        {"2024-03-31 23:59:59": date(2024, 3, 1), None: None},
        "timestamp_ntz",
    )


def test_default_currency_symbols_match_sample_dataset(spark, sample_shop):
    assert_rows_equal(
        default_currency_symbols(spark),
        collect_rows(Dataset(spark, sample_shop).currency_symbols),
    )
