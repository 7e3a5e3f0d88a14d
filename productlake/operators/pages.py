"""Parse fetched HTML into typed columns in a single pass.

A fetch is one attempt to download a page; it is empty if it returned no HTML. Pages are parsed in the
scan stage, before duplicates and retries are removed, so only the extracted fields are ever shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.functions.markup import extract
from productlake.functions.paths import IS_PATH_INCOMPLETE, IS_PATH_MISSING
from productlake.functions.shop import entity_id
from productlake.functions.text import trimmed, remove_substrings
from productlake.operators.keyed import last_per_key
from productlake.sources import layout

PAGE_KINDS = tuple(layout.LAYOUTS_BY_KIND)
IS_EMPTY = "coalesce(html, '') = ''"
# Whether a parsed page has all required fields. A product does not require a parseable price.
IS_COMPLETE = "fault IS NULL OR fault = 'bad_price'"

_HAS_ROOT = {
    "home": "home.menu IS NOT NULL",
    "catalog": "coalesce(catalog.results, catalog.brand_results) IS NOT NULL",
    "item": "item.product IS NOT NULL",
    "review": "review.has_root IS TRUE",
}

# Validation rules per page kind, evaluated in order on pages that have their root element.
_FAULT_RULES = {
    "home": {},
    "catalog": {"no_entries": "array_size(entries) = 0"},
    "item": {
        "no_item_id": "item_id IS NULL",
        "no_name": "product.name IS NULL",
        "no_category": IS_PATH_MISSING,
        "bad_category": IS_PATH_INCOMPLETE,
        "bad_price": "product.price NOT RLIKE '[0-9]'",
    },
    "review": {"no_item_id": "item_id IS NULL"},
}
PAGE_FAULTS = (
    "empty",
    "no_root",
    *dict.fromkeys(fault for rules in _FAULT_RULES.values() for fault in rules),
)


def parse_pages(
    fetches: DataFrame,
    *kinds: str,
    review_texts: bool = True,
    item_reviews: bool = False,
) -> DataFrame:
    """Parse the fetches of the given kinds (all kinds by default), returning one row per matching input row.

    Every page gets ``is_empty``, ``has_root`` and ``fault``, the first validation check that it fails.
    Each kind adds its own columns, which are null or empty on other pages:

    * home: ``menu_links`` (title, url)
    * catalog: ``entries``, ``next_url``, ``has_sort_box``, ``newest_url``
    * item: ``item_url``, ``item_id``, ``category_path`` (id, name, url), ``product`` (raw strings)
    * review: ``item_url``, ``item_id``, ``has_next``, ``reviews`` (raw strings; time only if ``review_texts`` is false)

    With ``item_reviews``, reviews are also extracted from item pages, provided that both kinds are parsed.
    """
    if kinds:
        fetches = fetches.filter(F.col("page_kind").isin(*kinds))
    kinds = kinds or PAGE_KINDS
    layouts = (
        layout.LAYOUTS_BY_KIND if review_texts else layout.LAYOUTS_WITHOUT_REVIEW_TEXTS
    )
    source_kinds = {
        kind: [kind, "item"] if item_reviews and kind == "review" else [kind]
        for kind in kinds
    }
    extracted_cols = [
        extract(
            F.when(F.col("page_kind").isin(source_kinds[k]), F.col("html")), layouts[k]
        ).alias(k)
        for k in kinds
    ]
    has_root = " OR ".join(
        f"(page_kind = '{kind}' AND {_HAS_ROOT[kind]})" for kind in kinds
    )
    columns = [F.expr(f"{IS_EMPTY} AS is_empty"), F.expr(f"{has_root} AS has_root")]
    canonical_urls = [
        f"{kind}.canonical_url" for kind in kinds if kind in ("item", "review")
    ]
    if canonical_urls:
        item_url = F.coalesce(*canonical_urls)
        columns += [item_url.alias("item_url"), entity_id(item_url).alias("item_id")]
    for kind in kinds:
        columns += _COLUMN_BUILDERS[kind]()
    fault_cases = " ".join(
        f"WHEN page_kind = '{kind}' AND {condition} THEN '{fault}'"
        for kind in kinds
        for fault, condition in _FAULT_RULES[kind].items()
    )
    return (
        fetches.select("*", *extracted_cols)
        .select(*fetches.columns, *columns)
        .selectExpr(
            "*",
            f"CASE WHEN is_empty THEN 'empty' WHEN NOT has_root THEN 'no_root' {fault_cases} END AS fault",
        )
    )


def _home_columns() -> list[Column]:
    return [F.expr("filter(home.menu, link -> link.url IS NOT NULL) AS menu_links")]


def _catalog_columns() -> list[Column]:
    newest_links = f"filter(catalog.sort_links, link -> contains(link.label, '{layout.NEWEST_SORT_LABEL}'))"
    return [
        F.expr(
            "array_compact(coalesce(catalog.results, catalog.brand_results, array())) AS entries"
        ),
        F.expr("IF(catalog.next_link.off, NULL, catalog.next_link.url) AS next_url"),
        F.expr("catalog.sort_links IS NOT NULL AS has_sort_box"),
        F.expr(f"get({newest_links}, 0).url AS newest_url"),
    ]


def _item_columns() -> list[Column]:
    def parse_breadcrumb(breadcrumb: Column) -> Column:
        label = breadcrumb["label"]
        url = breadcrumb["url"]
        name = remove_substrings(trimmed(label), "\\")
        return F.struct(
            entity_id(url).alias("id"),
            name.alias("name"),
            F.when(F.isnotnull(label), url).alias("url"),
        )

    return [
        F.transform(F.slice("item.crumbs", 1, 3), parse_breadcrumb).alias(
            "category_path"
        ),
        F.expr("item.product AS product"),
    ]


def _review_columns() -> list[Column]:
    return [
        F.expr("IF(review.has_root, review.reviews, array()) AS reviews"),
        F.expr("review.next_button_off IS FALSE AS has_next"),
    ]


_COLUMN_BUILDERS = {
    "home": _home_columns,
    "catalog": _catalog_columns,
    "item": _item_columns,
    "review": _review_columns,
}


def parse_distinct_pages(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Run ``parse_pages`` and deduplicate by ``fetch_id``, since a fetch may be delivered more than once."""
    return parse_pages(fetches, *kinds).dropDuplicates(["fetch_id"])


def get_latest_attempts(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the latest non-empty fetch per run and page, falling back to the latest empty one.

    Keeps the fetch metadata, ``is_empty`` and the given columns. ``page_no`` is null except on review pages.
    """
    keys = ["run_id", "url", "page_kind", "page_no"]
    order = ["fetched_at", "fetch_id"]
    attempts = pages.selectExpr(
        *keys[:-1],
        "IF(page_kind = 'review', page_no, NULL) AS page_no",
        *order,
        "is_empty",
        *columns,
    )
    return last_per_key(attempts, keys, ["NOT is_empty", *order])


def run_pages(pages: DataFrame, *columns: str) -> DataFrame:
    """Return the latest non-empty fetch per run and page. Pages with only empty fetches are dropped."""
    return get_latest_attempts(pages.filter("NOT is_empty"), *columns)


def with_detected_kinds(pages: DataFrame) -> DataFrame:
    """Add ``kinds_shown``: the page kinds whose root element is in the HTML, ordered item, review, catalog, home."""
    kinds = ", ".join(
        f"IF(roots.{kind}, '{kind}', NULL)" for kind in layout.ROOT_SELECTORS
    )
    with_roots = pages.withColumn("roots", extract("html", layout.ROOT_PRESENCE_LAYOUT))
    return with_roots.selectExpr(
        *pages.columns, f"array_compact(array({kinds})) AS kinds_shown"
    )


def check_page_kinds(fetches: DataFrame) -> DataFrame:
    """Add ``status`` (empty, ok, wrong_kind or no_root) and, for a wrong kind, the detected ``other_kind``.

    Redirects and error pages often return a different kind of page than the one requested.
    """
    status_expr = f"""CASE
        WHEN {IS_EMPTY} THEN 'empty'
        WHEN array_contains(kinds_shown, page_kind) THEN 'ok'
        WHEN array_size(kinds_shown) > 0 THEN 'wrong_kind'
        ELSE 'no_root' END"""
    with_status = with_detected_kinds(fetches).withColumn("status", F.expr(status_expr))
    return with_status.selectExpr(
        *fetches.columns,
        "status",
        "IF(status = 'ok', NULL, get(kinds_shown, 0)) AS other_kind",
    )
