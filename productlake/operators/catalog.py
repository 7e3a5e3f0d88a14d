"""Category hierarchy queries and per-category and per-brand reports over the stored catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.paths import PARENT_ID_EXPR_BY_TIER
from productlake.functions.text import normalize_name
from productlake.operators.keyed import lookup_join, union_all
from productlake.operators.prices import get_latest_prices
from productlake.operators.reviews import (
    VALID_RATING_EXPR,
    first_tags,
    aggregate_ratings,
)
from productlake.sources.tables import MAIN_CATEGORIES, CATEGORY_TABLES_BY_TIER

OVERLAP_BLOCK_SIZE = 64

_REVIEW_AGGREGATES = (
    "coalesce(sum(review_count), 0) AS review_count",
    "try_divide(sum(stars), sum(rated)) AS mean_rating",
)


def build_category_lineage(categories: DataFrame) -> DataFrame:
    """Return each granular category with the IDs and names of its middle and main ancestors.

    A granular category with no parent comes from a single-level path and is its own main category.
    """
    granular = categories.filter("tier = 'granular'").selectExpr(
        "category_id AS granular_cat_id",
        "category_name AS granular_name",
        "parent_category_id AS middle_category_id",
    )
    middle = categories.filter("tier = 'middle'").selectExpr(
        "category_id AS middle_category_id",
        "category_name AS middle_name",
        "parent_category_id",
    )
    main = categories.filter("tier = 'main'").selectExpr(
        "category_id AS main_category_id", "category_name AS main_name"
    )
    return (
        granular.join(middle, "middle_category_id", "left")
        .withColumn(
            "main_category_id",
            F.expr(
                "IF(middle_category_id IS NULL, granular_cat_id, parent_category_id)"
            ),
        )
        .drop("parent_category_id")
        .join(main, "main_category_id", "left")
    )


def main_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return (item_id, main_category_id) for each product that has a main category."""
    with_lineage = lookup_join(
        products, build_category_lineage(categories), ["granular_cat_id"], "inner"
    )
    return with_lineage.filter("main_category_id IS NOT NULL").select(
        "item_id", "main_category_id"
    )


def roll_up_categories(
    categories: DataFrame, links: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return product count, review count and mean rating per category, counting each product once per category."""
    ancestors_expr = "stack(2, 'middle', middle_category_id, 'main', main_category_id) AS (tier, category_id)"
    with_lineage = lookup_join(
        links.selectExpr("item_id", "category_id AS granular_cat_id"),
        build_category_lineage(categories),
        ["granular_cat_id"],
        "inner",
    )
    memberships = union_all(
        [
            links.selectExpr("item_id", "'granular' AS tier", "category_id"),
            with_lineage.selectExpr("item_id", ancestors_expr),
        ]
    )
    totals = (
        lookup_join(memberships.distinct(), aggregate_ratings(reviews), ["item_id"])
        .groupBy("tier", "category_id")
        .agg(F.expr("count(*) AS product_count"), *map(F.expr, _REVIEW_AGGREGATES))
    )
    all_categories = categories.select("tier", "category_id").join(
        totals, ["tier", "category_id"], "left"
    )
    return all_categories.fillna(0, ["product_count", "review_count"])


def find_category_conflicts(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Return scraped names and parents that conflict with the stored category, with record count and last seen time."""
    max_name_length = MAIN_CATEGORIES.widths["category_name"]
    stack_args = ", ".join(
        f"'{tier}', get(category_path, {i}), {PARENT_ID_EXPR_BY_TIER[tier]}"
        for i, tier in enumerate(CATEGORY_TABLES_BY_TIER)
    )
    unpivot_expr = f"stack(2, 'name', left(entry.name, {max_name_length}), 'parent', parent_id) AS (field, seen_value)"
    scraped = records.selectExpr(
        "scrape_id",
        "scraped_at",
        f"stack({len(CATEGORY_TABLES_BY_TIER)}, {stack_args}) AS (tier, entry, parent_id)",
    )
    scraped = scraped.selectExpr(
        "scrape_id", "scraped_at", "tier", "entry.id AS category_id", unpivot_expr
    )
    return (
        lookup_join(
            scraped.filter("seen_value IS NOT NULL"),
            categories,
            ["tier", "category_id"],
            "inner",
        )
        .withColumn(
            "stored_value",
            F.expr("IF(field = 'name', category_name, parent_category_id)"),
        )
        .filter("NOT seen_value <=> stored_value")
        .groupBy("tier", "category_id", "field", "seen_value", "stored_value")
        .agg(
            F.expr("count(DISTINCT scrape_id) AS records"),
            F.expr("max(scraped_at) AS last_seen_at"),
        )
    )


def compute_category_overlap(links: DataFrame) -> DataFrame:
    """Return each pair of overlapping categories with the shared product count and its fraction of each category.

    Products are pre-aggregated by category set, so each pair is generated once per distinct set rather than once
    per product, and only pairs that appear in the result are generated. Large sets are split into blocks to
    distribute them across tasks.
    """
    category_sets = (
        links.groupBy("item_id")
        .agg(F.expr("sort_array(collect_set(category_id)) AS ids"))
        .filter("array_size(ids) > 1")
        .groupBy("ids")
        .count()
    )
    blocks = (
        category_sets.selectExpr(
            "*", f"explode(sequence(1, array_size(ids), {OVERLAP_BLOCK_SIZE})) AS start"
        )
        .selectExpr("count", "slice(ids, start, array_size(ids)) AS ids")
        .repartition("ids")
    )
    pairs = (
        blocks.selectExpr(
            "*",
            f"posexplode(slice(ids, 1, {OVERLAP_BLOCK_SIZE})) AS (place, category_a)",
        )
        .selectExpr(
            "count",
            "category_a",
            "explode(slice(ids, place + 2, array_size(ids))) AS category_b",
        )
        .groupBy("category_a", "category_b")
        .agg(F.expr("sum(count) AS shared_products"))
    )
    category_sizes = links.groupBy("category_id").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            category_sizes.toDF(f"category_{side}", f"size_{side}"),
            [f"category_{side}"],
            "inner",
        )
    return pairs.selectExpr(
        "category_a",
        "category_b",
        "shared_products",
        "shared_products / size_a AS share_of_a",
        "shared_products / size_b AS share_of_b",
    )


def get_newest_products(products: DataFrame, links: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` newest products per category. Each task keeps only its local top N before the shuffle."""
    return (
        lookup_join(
            links.select("item_id", "category_id"), products, ["item_id"], "inner"
        )
        .selectExpr(
            "category_id",
            "row_number() OVER (PARTITION BY category_id ORDER BY first_seen_at DESC, item_id) AS seq",
            "item_id",
            "item_name",
            "first_seen_at",
        )
        .filter(f"seq <= {limit}")
    )


def summarise_brands(
    products: DataFrame, prices: DataFrame, reviews: DataFrame, currency: str = "USD"
) -> DataFrame:
    """Return product count, mean latest price, review count and mean rating per trimmed, case-insensitive brand."""
    latest_prices = get_latest_prices(
        prices.filter(F.col("currency_type") == currency)
    ).select("item_id", "price")
    return (
        products.select(
            "item_id",
            F.coalesce(normalize_name("item_brand"), F.lit("")).alias("brand"),
        )
        .join(latest_prices, "item_id", "left")
        .join(aggregate_ratings(reviews), "item_id", "left")
        .groupBy("brand")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("avg(price) AS mean_price"),
            *map(F.expr, _REVIEW_AGGREGATES),
        )
    )


def compute_language_mix(
    reviews: DataFrame, tags: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return review count, share of the category's reviews and mean rating per main category and review language."""
    language_expr = "IF(tag_id IS NULL, 'pending', coalesce(detected_language, 'unknown')) AS review_language"
    tagged = reviews.join(first_tags(tags), "review_id", "left").selectExpr(
        "item_id", language_expr, f"{VALID_RATING_EXPR} AS stars"
    )
    return (
        lookup_join(tagged, main_categories(products, categories), ["item_id"])
        .groupBy("main_category_id", "review_language")
        .agg(F.expr("count(*) AS review_count"), F.expr("avg(stars) AS mean_rating"))
        .selectExpr(
            "* EXCEPT (mean_rating)",
            "review_count / sum(review_count) OVER (PARTITION BY main_category_id) AS share",
            "mean_rating",
        )
    )
