"""CSS selectors and field layouts for the shop's pages. Update this file when the shop changes its markup."""

from productlake.functions.markup import (
    TEXT,
    Field,
    attribute,
    select_all,
    exists,
    first,
    has_class,
    record,
)

# Selectors match the shop's spelling, including typos. A page must contain one of the root elements for its kind.
MENU_SELECTOR = "ul.headerCate_itemBox"
RESULT_LIST_SELECTOR = "ul.js_seachResultList"
BRAND_LIST_SELECTOR = "ul.brandList_content"
PRODUCT_BOX_SELECTOR = "div.goodsIntro_infoWrap"
REVIEW_BOX_SELECTOR = "div#js-reviewWrap"
ROOT_SELECTORS = {
    "item": [PRODUCT_BOX_SELECTOR],
    "review": [REVIEW_BOX_SELECTOR],
    "catalog": [RESULT_LIST_SELECTOR, BRAND_LIST_SELECTOR],
    "home": [MENU_SELECTOR],
}

# Menu titles of departments that only duplicate other catalogs, and the label of the newest-first sort link.
DUPLICATE_DEPARTMENTS = ("Fashion", "Top Brands")
NEWEST_SORT_LABEL = "New"

_HREF = attribute("href")
_CANONICAL_URL = first("link[rel=canonical]", _HREF)
_CATALOG_ENTRIES = select_all("li.gbGoodsItem", first("a", _HREF))

HOME_LAYOUT = record(
    menu=first(
        MENU_SELECTOR,
        select_all(
            "li.headerCate_item",
            first("a", record(title=attribute("title"), url=_HREF)),
        ),
    )
)

CATALOG_LAYOUT = record(
    results=first(RESULT_LIST_SELECTOR, _CATALOG_ENTRIES),
    brand_results=first(BRAND_LIST_SELECTOR, _CATALOG_ENTRIES),
    next_link=first(
        "div.cateMain_pages",
        first("a.pageNext", record(url=_HREF, off=has_class("disable"))),
    ),
    sort_links=first(
        "p.js-SortItemBox", select_all("a.js-orderItem", record(label=TEXT, url=_HREF))
    ),
)

ITEM_LAYOUT = record(
    canonical_url=_CANONICAL_URL,
    crumbs=select_all(
        "a.cGoodsCrumb_itemLink[itemprop=item]", record(label=first("span"), url=_HREF)
    ),
    product=first(
        PRODUCT_BOX_SELECTOR,
        record(
            name=first("h1.goodsIntro_title"),
            summary=first("div.goodsIntro_summary"),
            brand=first("label.goodsIntro_brand"),
            rating=first("span.gbStarGrade_count"),
            review_count=first("a.goodsIntro_reviews"),
            answer_count=first("a.goodsIntro_faq"),
            price=first("span.goodsIntro_price"),
            discount=first("span.goodsIntro_priceDiscount"),
        ),
    ),
)

_TIME_TEXT = first("p.goodsReviews_itemTime")
_REVIEW_RECORD = record(
    id=attribute("data-review-id"),
    user_name=first("strong.goodsReviews_itemUserName"),
    title=first("strong.goodsReviews_itemTitleText"),
    stars=first("i.rating_full", attribute("data-index")),
    attributes=first("span.goodsReviews_itemAttrEach"),
    blocks=select_all(
        "dl.goodsReviews_itemCont", record(heading=first("dt"), body=first("dd"))
    ),
    time_text=_TIME_TEXT,
)


def _review_page(review_field: Field) -> Field:
    next_button_disabled = first("a[data-goto=next]", has_class("disabled"))
    return record(
        canonical_url=_CANONICAL_URL,
        has_root=exists(REVIEW_BOX_SELECTOR),
        reviews=select_all("li.goodsReviews_item", review_field),
        next_button_off=first(
            "div.goodsReviews_pageWrap", first("div.gbPaging", next_button_disabled)
        ),
    )


LAYOUTS_BY_KIND = {
    "home": HOME_LAYOUT,
    "catalog": CATALOG_LAYOUT,
    "item": ITEM_LAYOUT,
    "review": _review_page(_REVIEW_RECORD),
}

# For jobs that only need review counts or timestamps.
LAYOUTS_WITHOUT_REVIEW_TEXTS = {
    **LAYOUTS_BY_KIND,
    "review": _review_page(record(time_text=_TIME_TEXT)),
}

ROOT_PRESENCE_LAYOUT = record(
    **{kind: exists(*selectors) for kind, selectors in ROOT_SELECTORS.items()}
)
ALL_LINKS = select_all("a", _HREF)
