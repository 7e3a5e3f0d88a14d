"""Extract departments, catalog entries, products, category paths and reviews from parsed pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.functions.paths import CATEGORY_EXPR_BY_TIER
from productlake.functions.shop import (
    file_stem,
    extract_price_amount,
    extract_currency_symbol,
    review_time,
)
from productlake.functions.text import (
    digits_of,
    trimmed,
    whole_number,
    remove_substrings,
)
from productlake.sources import layout


def departments() -> Column:
    """Return a home page's distinct ``menu_links``, excluding departments that duplicate other catalogs."""

    def is_unique_department(link: Column) -> Column:
        return link["title"].isNull() | ~link["title"].isin(
            *layout.DUPLICATE_DEPARTMENTS
        )

    return F.array_distinct(F.filter("menu_links", is_unique_department))


def extract_department_links(home_pages: DataFrame, *columns: str) -> DataFrame:
    """Return (department_name, department_url) for each department on each home page."""
    return home_pages.select(
        *columns, F.inline(departments()).alias("department_name", "department_url")
    )


def catalog_entries(catalog_pages: DataFrame, *columns: str) -> DataFrame:
    """Return (entry_no, item_url, item_id) for each product link, numbered from 1 in page order."""
    entries = catalog_pages.selectExpr(
        *columns, "posexplode(entries) AS (place, item_url)"
    )
    return entries.withColumns(
        {"entry_no": F.expr("place + 1"), "item_id": file_stem("item_url")}
    ).drop("place")


def extract_product_records(item_pages: DataFrame) -> DataFrame:
    """Extract a scraped product record from each item page with a product root element, keyed by its fetch id."""
    return item_pages.filter("product IS NOT NULL").select(
        F.expr("fetch_id AS scrape_id"),
        F.expr("fetched_at AS scraped_at"),
        "item_id",
        remove_substrings(trimmed("product.name"), "\n").alias("item_name"),
        "item_url",
        "category_path",
        F.expr("product.summary AS description"),
        trimmed(remove_substrings("product.brand", "Brand:\n", "\n")).alias("brand"),
        trimmed(remove_substrings("product.rating", "\n")).alias("rating"),
        digits_of("product.review_count").alias("customer_reviews_count"),
        digits_of("product.answer_count").alias("customer_answer_count"),
        extract_price_amount("product.price").alias("price"),
        extract_currency_symbol("product.price").alias("currency_symbol"),
        digits_of("product.discount").alias("discount"),
    )


def explode_category_tiers(paths: DataFrame, *columns: str) -> DataFrame:
    """Return one row per populated ``category_path`` tier. A short path's last category is also its granular tier."""
    stack_args = ", ".join(
        f"'{tier}', {category_expr}"
        for tier, category_expr in CATEGORY_EXPR_BY_TIER.items()
    )
    return (
        paths.selectExpr(
            *columns,
            f"stack({len(CATEGORY_EXPR_BY_TIER)}, {stack_args}) AS (tier, category)",
        )
        .filter("category IS NOT NULL")
        .selectExpr(
            *columns,
            "tier",
            "category.id AS category_id",
            "category.name AS category_name",
            "category.url AS category_url",
        )
    )


def review_records(review_pages: DataFrame, *columns: str) -> DataFrame:
    """Extract one scraped record per review, with ``review_no`` starting at 1 on each page.

    If either the site's review id (``user_id``) or the user name is missing, both are set to null.
    """

    def prepend_newline(text: Column) -> Column:
        return F.concat(F.lit("\n"), text)

    def parse_review(review: Column, index: Column) -> Column:
        user_id = F.when(
            F.isnotnull(review["user_name"]),
            whole_number(review["id"], "bigint", max_digits=18),
        )
        blocks = F.transform(
            review["blocks"],
            lambda block: F.concat_ws(
                "", prepend_newline(block["heading"]), prepend_newline(block["body"])
            ),
        )
        return F.struct(
            (index + 1).alias("review_no"),
            user_id.alias("user_id"),
            F.when(F.isnotnull(user_id), review["user_name"]).alias("user_name"),
            review["title"].alias("review_title"),
            review["stars"].alias("review_rating"),
            review["attributes"].alias("review_attributes"),
            F.array_join(blocks, "").alias("review_text"),
            review_time(review["time_text"]).alias("post_timestamp"),
        )

    # Parse reviews before exploding the array; otherwise every downstream filter would parse them again.
    pages = review_pages.selectExpr(
        "fetch_id AS scrape_id",
        "fetched_at AS scraped_at",
        "item_id",
        "page_no",
        *columns,
        "reviews",
    )
    reviews = pages.select(
        *pages.columns[:-1], F.inline(F.transform("reviews", parse_review))
    )
    return reviews.selectExpr("xxhash64(scrape_id, review_no) AS record_id", "*")
