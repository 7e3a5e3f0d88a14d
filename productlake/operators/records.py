"""Validate scraped records and transform them to match the store's table schemas."""

import json
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions import paths
from productlake.functions.periods import MICROSECOND_TIMESTAMP_OPTIONS
from productlake.functions.text import decimal_number, whole_number
from productlake.operators.keyed import first_per_key, lookup_join, with_exists_flag
from productlake.sources.tables import PRODUCTS, REVIEWS, CATEGORY_TABLES_BY_TIER

Rules = Mapping[str, str]

MAX_INLINE_SYMBOLS = 500

# Each rule maps a rejection reason to the SQL predicate that matches invalid records.
PRODUCT_RULES = {
    "no_item_id": "item_id IS NULL",
    "no_name": "item_name IS NULL",
    "no_url": "item_url IS NULL",
    "no_category": paths.IS_PATH_MISSING,
    "bad_category": paths.IS_PATH_INCOMPLETE,
}
ITEM_RULES = {
    "no_item_id": "item_id IS NULL",
    "unknown_item": "item_id IS NOT NULL AND NOT item_is_stored",
}
LINK_RULES = {**ITEM_RULES, "unknown_category": "NOT category_is_stored"}
CURRENCY_RULES = {"unknown_currency": "price <> 0 AND currency_type IS NULL"}
PRICE_RULES = {
    **CURRENCY_RULES,
    "bad_price": "isnan(price) OR abs(price) = double('inf')",
}
REVIEW_FIELD_RULES = {
    "no_item_id": "item_id IS NULL",
    "no_user_id": "user_id IS NULL",
    "no_time": "post_timestamp IS NULL",
}
REVIEW_RULES = {**REVIEW_FIELD_RULES, **ITEM_RULES}
REJECTION_REASONS = tuple(
    {**PRODUCT_RULES, **LINK_RULES, **PRICE_RULES, **REVIEW_RULES}
)


class ValidatedRecords(NamedTuple):
    """Records and their validation rules. ``checked`` is ``source`` plus any columns the rules require."""

    source: DataFrame
    checked: DataFrame
    rules: Rules
    key: str

    def accepted(self) -> DataFrame:
        """Return the rows that pass all validation rules."""
        return self.checked.filter(f"{self._any_broken()} IS NOT TRUE")

    def rejected(self, feed: str) -> DataFrame:
        """Return one (feed, record_key, reason, record) row per record and violated rule."""
        reason_exprs = ", ".join(
            f"IF({predicate}, '{reason}', NULL)"
            for reason, predicate in self.rules.items()
        )
        return self.checked.filter(self._any_broken()).select(
            F.lit(feed).alias("feed"),
            F.expr(f"CAST({self.key} AS string) AS record_key"),
            F.expr(f"explode(array_compact(array({reason_exprs}))) AS reason"),
            F.to_json(
                F.struct(*self.source.columns), MICROSECOND_TIMESTAMP_OPTIONS
            ).alias("record"),
        )

    def _any_broken(self) -> str:
        return f"({' OR '.join(f'({predicate})' for predicate in self.rules.values())})"


class AllProductsExcept(NamedTuple):
    """Indicates that every product a batch references is stored, except for the distinct ids in ``missing``."""

    missing: DataFrame


StoredProducts = DataFrame | AllProductsExcept


def with_currency_code(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``currency_type`` by exact match on ``currency_symbol``; unknown symbols map to null.

    The join key is heavily skewed, so a small lookup table is inlined as a map literal instead of joined.
    """
    symbols = symbols.selectExpr("symbol AS currency_symbol", "currency_type")
    symbol_rows = symbols.take(MAX_INLINE_SYMBOLS + 1)
    if len(symbol_rows) > MAX_INLINE_SYMBOLS:
        return lookup_join(df, symbols, ["currency_symbol"])
    currency_map = F.from_json(
        F.lit(json.dumps(dict(symbol_rows))), "map<string,string>"
    )
    return df.withColumn(
        "currency_type", F.try_element_at(currency_map, "currency_symbol")
    )


def _with_item_exists_flag(records: DataFrame, products: StoredProducts) -> DataFrame:
    if isinstance(products, AllProductsExcept):
        flagged = with_exists_flag(
            records, "item_id", products.missing, "item_id", "_is_missing"
        )
        return flagged.selectExpr(
            *records.columns,
            "item_id IS NOT NULL AND NOT _is_missing AS item_is_stored",
        )
    return with_exists_flag(records, "item_id", products, "item_id", "item_is_stored")


def validate_products(records: DataFrame) -> ValidatedRecords:
    """Validate that product records have the fields the product table requires."""
    return ValidatedRecords(records, records, PRODUCT_RULES, "scrape_id")


def validate_visits(
    records: DataFrame, symbols: DataFrame, price_rules: Rules = PRICE_RULES
) -> ValidatedRecords:
    """Validate product records against both the product rules and the price rules."""
    return ValidatedRecords(
        records,
        with_currency_code(records, symbols),
        {**PRODUCT_RULES, **price_rules},
        "scrape_id",
    )


def validate_links(
    records: DataFrame,
    products: StoredProducts,
    granular_categories: DataFrame | None = None,
) -> ValidatedRecords:
    """Validate each valid path's (item_id, category_id) pair against stored products and, if given, categories."""
    links = records.filter(paths.IS_PATH_VALID).selectExpr(
        "scrape_id", "item_id", f"{paths.GRANULAR_ID_EXPR} AS category_id"
    )
    flagged = _with_item_exists_flag(links, products)
    if granular_categories is None:
        return ValidatedRecords(links, flagged, ITEM_RULES, "scrape_id")
    flagged = with_exists_flag(
        flagged, "category_id", granular_categories, "category_id", "category_is_stored"
    )
    return ValidatedRecords(links, flagged, LINK_RULES, "scrape_id")


def validate_prices(
    records: DataFrame, symbols: DataFrame, products: StoredProducts
) -> ValidatedRecords:
    """Validate priced records against known currencies and stored products. A price of 0 is treated as missing."""
    priced_records = records.filter("price <> 0").select(
        "scrape_id", "scraped_at", "item_id", "price", "currency_symbol", "discount"
    )
    flagged = _with_item_exists_flag(
        with_currency_code(priced_records, symbols), products
    )
    return ValidatedRecords(
        priced_records, flagged, {**ITEM_RULES, **PRICE_RULES}, "scrape_id"
    )


def validate_reviews(
    records: DataFrame, products: StoredProducts | None = None
) -> ValidatedRecords:
    """Validate that review records have ids, a timestamp and, if ``products`` is given, a stored product."""
    if products is None:
        return ValidatedRecords(records, records, REVIEW_FIELD_RULES, "record_id")
    return ValidatedRecords(
        records, _with_item_exists_flag(records, products), REVIEW_RULES, "record_id"
    )


def build_category_rows(records: DataFrame) -> DataFrame:
    """Extract each tier's categories from valid paths, keeping the earliest record per category."""
    stack_args = ", ".join(
        f"'{tier}', {paths.CATEGORY_EXPR_BY_TIER[tier]}, {paths.PARENT_ID_EXPR_BY_TIER[tier]}"
        for tier in CATEGORY_TABLES_BY_TIER
    )
    candidates = (
        records.filter(paths.IS_PATH_VALID)
        .selectExpr(
            "scraped_at",
            "scrape_id",
            f"stack({len(CATEGORY_TABLES_BY_TIER)}, {stack_args}) AS (tier, category, parent_category_id)",
        )
        .filter("category IS NOT NULL")
        .selectExpr(
            "* EXCEPT (category)",
            "category.id AS category_id",
            "category.name AS category_name",
            "category.url AS category_url",
        )
    )
    return first_per_key(
        candidates, ["tier", "category_id"], ["scraped_at", "scrape_id"]
    )


def build_product_rows(records: DataFrame) -> DataFrame:
    """Conform product records to the product table's column types and widths. Never fails on invalid values."""
    projected = records.select(
        F.expr("scrape_id AS source_id"),
        "item_id",
        "item_name",
        "item_url",
        F.expr("scraped_at AS first_seen_at"),
        F.expr(f"{paths.GRANULAR_ID_EXPR} AS granular_cat_id"),
        F.expr("description AS item_description"),
        F.expr("brand AS item_brand"),
        decimal_number("rating").alias("item_rating"),
        whole_number("customer_reviews_count").alias("customer_reviews_count"),
        whole_number("customer_answer_count").alias("customer_answer_count"),
    )
    return PRODUCTS.fit(projected)


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the earliest product row for each item."""
    return first_per_key(products, ["item_id"], ["first_seen_at", "source_id"])


def build_price_rows(priced_records: DataFrame) -> DataFrame:
    """Build one price observation per visit. The input must already have a ``currency_type`` column."""
    return priced_records.select(
        F.expr("scrape_id AS source_id"),
        "item_id",
        "price",
        "currency_type",
        F.expr("scraped_at AS scrape_timestamp"),
        whole_number("discount", "float").alias("discount_percentage"),
    ).distinct()


def build_review_rows(records: DataFrame) -> DataFrame:
    """Build one review table row per site review from its earliest record; later edits are ignored.

    Timestamp ties are broken by record id or, for records parsed from pages, by fetch and position on the page.
    """
    projected = records.select(
        F.expr(
            "struct(scrape_id, review_no) AS place"
            if "review_no" in records.columns
            else "record_id AS place"
        ),
        F.expr("record_id AS source_id"),
        "scraped_at",
        "item_id",
        "user_id",
        "user_name",
        "review_title",
        whole_number("review_rating", max_digits=9).alias("review_rating"),
        "review_attributes",
        "review_text",
        "post_timestamp",
    )
    order_cols = ["scraped_at", "place", "source_id"]
    return first_per_key(
        REVIEWS.fit(projected), ["item_id", "user_id"], order_cols
    ).drop("place")


def find_violations(
    product_records: DataFrame,
    review_records: DataFrame,
    symbols: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Validate a batch before loading and return its rule violations as (feed, record_key, reason, record).

    A review may reference a product that is not stored yet if the batch contains a valid record for that product.
    """
    validated_products = validate_visits(product_records, symbols, CURRENCY_RULES)
    incoming_ids = validate_products(product_records).accepted().select("item_id")
    validated_reviews = validate_reviews(
        review_records, products.select("item_id").union(incoming_ids).distinct()
    )
    return (
        validated_products.rejected("scraped_products")
        .union(validated_reviews.rejected("scraped_reviews"))
        .distinct()
    )
