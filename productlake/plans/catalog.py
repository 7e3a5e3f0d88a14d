"""Queries on categories, brands and product documents."""

from pyspark.sql import DataFrame, SparkSession

from productlake.operators import catalog, documents
from productlake.operators.crawl import DEFAULT_MAX_PRODUCTS
from productlake.operators.keyed import union_all
from productlake.operators.predictions import (
    suggest_categories,
    find_uncategorised_products,
)
from productlake.sources.feeds import Dataset


def newest_products_per_category(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_MAX_PRODUCTS
) -> DataFrame:
    """Return the newest products per granular category by first-seen time. ``count`` defaults to the crawl limit."""
    dataset = Dataset(spark, data_dir)
    return catalog.get_newest_products(
        dataset.products, dataset.product_categories, count
    )


def assemble_scraped_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per product visit, with its categories, price and scraped reviews."""
    dataset = Dataset(spark, data_dir)
    return documents.build_visit_documents(
        dataset.scraped_products, dataset.scraped_reviews, dataset.currency_symbols
    )


def assemble_scraped_product_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Build each visit's full document as numbered pages of bounded size, for visits too large for one row."""
    dataset = Dataset(spark, data_dir)
    return documents.build_visit_documents(
        dataset.scraped_products,
        dataset.scraped_reviews,
        dataset.currency_symbols,
        page_size,
    )


def assemble_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested document per stored product, with its category names, price history and all review ids."""
    dataset = Dataset(spark, data_dir)
    return documents.build_product_documents(
        dataset.products,
        dataset.categories,
        dataset.product_categories,
        dataset.prices,
        dataset.reviews,
    )


def assemble_stored_product_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Build each stored product's full document as numbered pages of bounded size, for those too large for one row."""
    dataset = Dataset(spark, data_dir)
    return documents.build_product_documents(
        dataset.products,
        dataset.categories,
        dataset.product_categories,
        dataset.prices,
        dataset.reviews,
        page_size,
    )


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct products, reviews and mean rating per category, including its descendant categories."""
    dataset = Dataset(spark, data_dir)
    return catalog.roll_up_categories(
        dataset.categories, dataset.product_categories, dataset.reviews
    )


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category names and parents in scraped paths that differ from the stored values.

    Stored categories are immutable, so this is the only query that surfaces renamed or moved categories.
    """
    dataset = Dataset(spark, data_dir)
    return catalog.find_category_conflicts(dataset.scraped_products, dataset.categories)


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of categories with products in common. A share near 1 indicates a mostly redundant catalog."""
    return catalog.compute_category_overlap(Dataset(spark, data_dir).product_categories)


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise products, mean latest dollar price, reviews and mean rating per brand (case-insensitive)."""
    dataset = Dataset(spark, data_dir)
    return catalog.summarise_brands(dataset.products, dataset.prices, dataset.reviews)


def language_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, share and mean rating per main category and review language.

    Untagged reviews are reported as ``pending``, and reviews tagged without a language as ``unknown``.
    """
    dataset = Dataset(spark, data_dir)
    return catalog.compute_language_mix(
        dataset.reviews, dataset.review_languages, dataset.products, dataset.categories
    )


def suggest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a granular category from the name and description of products scraped without breadcrumbs.

    Stored products whose id ends in 0 or 5 are held out from training and also scored, for evaluation.
    """
    dataset = Dataset(spark, data_dir)
    holdout_predicate = "right(item_id, 1) IN ('0', '5')"
    products_to_score = union_all(
        [
            dataset.products.filter(holdout_predicate).selectExpr(
                "*", "'withheld' AS origin"
            ),
            find_uncategorised_products(
                dataset.scraped_products, dataset.products
            ).selectExpr("*", "'scraped' AS origin"),
        ]
    )
    return suggest_categories(
        dataset.products.filter(f"NOT {holdout_predicate}"), products_to_score, "origin"
    )
