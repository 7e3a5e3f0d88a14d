"""Build nested product documents for consumers that need a product together with its related records.

An unpaginated document must fit in a single row, which Spark limits to 2 GB. With ``page_size``, each document is
split into numbered pages with at most that many elements per list, which supports lists of any length.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.paths import CATEGORY_EXPR_BY_TIER
from productlake.operators.catalog import build_category_lineage
from productlake.operators.keyed import lookup_join, union_all
from productlake.operators.ordered import OrderedGroups
from productlake.operators.records import with_currency_code

_REVIEW_STRUCT = "struct(user_id, user_name, review_title, review_rating, review_attributes, review_text, post_timestamp)"
_PRICE_STRUCT = "struct(scrape_timestamp, price, currency_type, discount_percentage)"


class _ChildList(NamedTuple):
    """Definition of a nested list: its source rows, sort columns and the SQL expression for each element."""

    rows: DataFrame
    order: list[str]
    element: str


def build_visit_documents(
    product_records: DataFrame,
    review_records: DataFrame,
    currency_symbols: DataFrame,
    page_size: int | None = None,
) -> DataFrame:
    """Build one document per visit with its three category tiers, price record and scraped reviews in site order."""
    visits = with_currency_code(product_records, currency_symbols).selectExpr(
        "scrape_id",
        "item_id",
        *(
            f"{category_expr} AS {tier}_category"
            for tier, category_expr in CATEGORY_EXPR_BY_TIER.items()
        ),
        "IF(price <> 0 AND currency_symbol <> '', struct(price, currency_type, scraped_at), NULL) AS price_record",
    )
    reviews = _ChildList(
        review_records.withColumnRenamed("page_no", "site_page"),
        ["site_page", "record_id"],
        _REVIEW_STRUCT,
    )
    return _nest_children(
        visits.distinct(),
        "scrape_id",
        {"reviews": reviews},
        page_size,
        drop_copies=True,
    )


def build_product_documents(
    products: DataFrame,
    categories: DataFrame,
    category_links: DataFrame,
    prices: DataFrame,
    reviews: DataFrame,
    page_size: int | None = None,
) -> DataFrame:
    """Build one document per stored product with category names and sorted category ids, prices and review ids."""
    enriched_products = lookup_join(
        products, build_category_lineage(categories), ["granular_cat_id"]
    )
    enriched_products = enriched_products.select(
        "item_id", "item_name", "main_name", "middle_name", "granular_name"
    )
    child_lists = {
        "category_ids": _ChildList(category_links, ["category_id"], "category_id"),
        "price_history": _ChildList(
            prices, ["scrape_timestamp", "price_id"], _PRICE_STRUCT
        ),
        "review_ids": _ChildList(reviews, ["review_id"], "review_id"),
    }
    return _nest_children(enriched_products, "item_id", child_lists, page_size)


def _nest_children(
    parents: DataFrame,
    key: str,
    child_lists: dict[str, _ChildList],
    page_size: int | None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add the child lists to each parent as arrays that may be empty but never null, collected in a single shuffle."""
    source_dfs, child_dfs, agg_exprs = [], [], {}
    for name, (rows, order_cols, element_expr) in child_lists.items():
        source_df = rows.selectExpr(key, *order_cols, f"{element_expr} AS {name}")
        child_df = source_df.distinct() if drop_copies else source_df
        source_dfs.append(source_df)
        child_dfs.append(
            OrderedGroups(source_df, [key], order_cols).paged(child_df, page_size)
            if page_size
            else child_df
        )
        entry_expr = (
            f"IF({name} IS NULL, NULL, struct({', '.join(order_cols)}, {name}))"
        )
        agg_exprs[name] = f"sort_array(collect_list({entry_expr})).{name}"

    if page_size:
        first_pages = parents.selectExpr(key, "0L AS page_no")
        agg_cols = [
            F.expr(f"{agg_expr} AS {name}") for name, agg_expr in agg_exprs.items()
        ]
        pages = (
            union_all([*child_dfs, first_pages]).groupBy(key, "page_no").agg(*agg_cols)
        )
        return lookup_join(pages, parents, [key], "inner").select(
            *parents.columns, "page_no", *child_lists
        )
    all_order_cols = [
        column for child_list in child_lists.values() for column in child_list.order
    ]
    collected = OrderedGroups(union_all(source_dfs), [key], all_order_cols).lists(
        union_all(child_dfs), **agg_exprs
    )
    coalesce_exprs = [f"coalesce({name}, array()) AS {name}" for name in child_lists]
    return parents.join(collected, key, "left").selectExpr(
        *parents.columns, *coalesce_exprs
    )
