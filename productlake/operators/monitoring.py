"""Crawl monitoring reports: fetch failures, listing changes and URLs still to be fetched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.markup import extract
from productlake.functions.shop import entity_id, review_time
from productlake.functions.text import trimmed
from productlake.operators.extraction import departments
from productlake.operators.keyed import with_exists_flag
from productlake.operators.ordered import OrderedGroups, previous_row
from productlake.operators.pages import IS_EMPTY, parse_pages, run_pages
from productlake.sources import layout


def build_run_report(fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """Return per-run counts of total fetches, failed fetches, and parsed products and reviews."""
    undated_count = F.array_size(
        F.filter("reviews.time_text", lambda text: F.isnull(review_time(text)))
    )
    pages = parse_pages(fetches, review_texts=False).select(
        "fetch_id",
        "run_id",
        "fetched_at",
        "is_empty",
        "has_root",
        F.expr("IF(page_kind = 'item' AND has_root, item_id, NULL) AS item_id"),
        F.expr("array_size(reviews) AS review_count"),
        undated_count.alias("undated"),
    )
    count_exprs = {
        "fetches": "count(*)",
        "empty_fetches": "count_if(is_empty)",
        "rootless_fetches": "count_if(NOT is_empty AND NOT has_root)",
        "products_parsed": "count(DISTINCT item_id)",
        "reviews_parsed": "sum(review_count)",
        "undated_reviews": "sum(undated)",
    }
    run_totals = (
        pages.distinct()
        .groupBy("run_id")
        .agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
            F.expr("max(fetched_at) AS last_fetch_at"),
        )
    )
    return (
        runs.select("run_id", "run_kind")
        .join(run_totals, "run_id", "left")
        .fillna(0, list(count_exprs))
    )


def compute_fill_rates(fetches: DataFrame) -> DataFrame:
    """Compute the daily fill rate of each field on product pages. A drop indicates that the markup changed."""
    checks = {
        name: f"product.{name} IS NOT NULL"
        for name in layout.ITEM_LAYOUT.data_type["product"].dataType.names
    }
    checks |= {
        "canonical_url": "item_url IS NOT NULL",
        "crumbs": "array_size(category_path) > 0",
    }
    return (
        parse_pages(fetches, "item")
        .filter("has_root")
        .selectExpr(
            "fetch_id",
            "CAST(fetched_at AS date) AS fetch_date",
            *(f"{expr} AS {name}" for name, expr in checks.items()),
        )
        .distinct()
        .groupBy("fetch_date")
        .agg(
            F.expr("count(*) AS fetches"),
            *(F.expr(f"count_if({name}) AS {name}") for name in checks),
        )
        .unpivot(["fetch_date", "fetches"], list(checks), "field", "found")
        .selectExpr(
            "fetch_date", "field", "fetches", "found", "found / fetches AS fill_rate"
        )
    )


def profile_review_time_formats(fetches: DataFrame) -> DataFrame:
    """Return each distinct time string on review pages with its count and parsed timestamp (null if unparseable)."""
    return (
        parse_pages(fetches, "review", review_texts=False)
        .selectExpr("fetch_id", "reviews.time_text AS texts")
        .distinct()
        .selectExpr("explode(texts) AS text")
        .filter("text IS NOT NULL")
        .groupBy(trimmed("text").alias("time_text"))
        .agg(F.expr("count(*) AS occurrences"))
        .withColumn("post_timestamp", review_time("time_text"))
    )


def summarise_linked_ids(
    fetches: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the links to each product and category id across all pages, and flag the ids that are already stored."""
    entity_ids = F.array_compact(F.transform("urls", entity_id))
    pages = fetches.select(
        "fetch_id", extract("html", layout.ALL_LINKS).alias("urls")
    ).select("fetch_id", entity_ids.alias("ids"))
    link_counts = (
        pages.distinct()
        .selectExpr("fetch_id", "explode(ids) AS entity_id")
        .groupBy("entity_id")
        .agg(F.expr("count(*) AS links"), F.expr("count(DISTINCT fetch_id) AS fetches"))
    )
    stored_products = products.selectExpr("item_id AS id").filter(
        "startswith(id, 'pp_')"
    )
    stored_categories = (
        categories.selectExpr("category_id AS id")
        .filter("startswith(id, 'c_')")
        .distinct()
    )
    flagged = with_exists_flag(
        link_counts,
        "entity_id",
        stored_products.union(stored_categories),
        "id",
        "is_stored",
    )
    kind_expr = "IF(startswith(entity_id, 'pp_'), 'product', 'category') AS entity_kind"
    return flagged.selectExpr("entity_id", kind_expr, "links", "fetches", "is_stored")


def frontier(fetches: DataFrame) -> DataFrame:
    """Return the crawl frontier: linked catalog and product pages that have no non-empty fetch in any run."""
    linked_urls = (
        parse_pages(fetches, "home", "catalog")
        .withColumn(
            "catalogs",
            F.coalesce(departments()["url"], F.array("next_url", "newest_url")),
        )
        .withColumnRenamed("url", "referrer")
        .selectExpr(
            "referrer",
            "fetched_at",
            "explode(map('catalog', catalogs, 'item', entries)) AS (kind, urls)",
        )
        .selectExpr(
            "referrer", "fetched_at", "kind AS page_kind", "explode(urls) AS url"
        )
        .filter("url IS NOT NULL")
        .groupBy("url", "page_kind")
        .agg(
            F.expr("count(DISTINCT referrer) AS referrers"),
            F.expr("max(fetched_at) AS last_linked_at"),
        )
    )
    attempted_urls = (
        fetches.filter("page_kind IN ('catalog', 'item')")
        .selectExpr("url", "page_kind", f"IF({IS_EMPTY}, fetch_id, NULL) AS failed_id")
        .distinct()
        .groupBy("url", "page_kind")
        .agg(
            F.expr("count(failed_id) AS failed"),
            F.expr("any(failed_id IS NULL) AS fetched"),
        )
    )
    return (
        linked_urls.join(attempted_urls, ["url", "page_kind"], "left")
        .filter("fetched IS NOT TRUE")
        .selectExpr(
            "url",
            "page_kind",
            "referrers",
            "last_linked_at",
            "coalesce(failed, 0) AS failed_fetches",
        )
    )


def detect_listing_changes(fetches: DataFrame) -> DataFrame:
    """Count the products added, removed, moved and unchanged on each catalog page since its previous crawl."""
    listing_expr = (
        "sort_array(transform(entries, (href, place) -> struct(href, place))) AS listed"
    )
    # Deduplicate by href, keeping each product's first position, which sorts ahead of its duplicates.
    dedup_expr = (
        "filter(listed, (entry, n) -> NOT entry.href <=> get(listed, n - 1).href)"
    )
    pages = run_pages(parse_pages(fetches, "catalog"), listing_expr).filter(
        "array_size(listed) > 0"
    )
    pages = pages.withColumn("listed", F.expr(dedup_expr))
    url_groups = OrderedGroups(
        fetches.filter("page_kind = 'catalog'"), ["url"], ["fetched_at", "fetch_id"]
    )
    previous_crawl = previous_row("fetched_at", "fetch_id", "run_id", "listed")
    entry_key = "entry -> entry.place || ' ' || entry.href"
    return (
        url_groups.running(
            url_groups.reusable(pages), before={"previous": previous_crawl}
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "array_size(array_intersect(listed.href, previous.listed.href)) AS on_both",
            f"array_intersect(transform(listed, {entry_key}), transform(previous.listed, {entry_key})) AS unmoved",
        )
        .selectExpr(
            "run_id",
            "url",
            "previous.run_id AS previous_run_id",
            "array_size(listed) - on_both AS entered",
            "array_size(previous.listed) - on_both AS dropped",
            "on_both - array_size(unmoved) AS moved",
            "array_size(unmoved) AS kept",
        )
    )
