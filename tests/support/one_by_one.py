"""Brute-force reference implementations of the page queries, in plain Python that processes one page at a time."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from itertools import count, islice
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import dom

SKIPPED_TITLES = ("Fashion", "Top Brands")
PRODUCT_ELEMENTS = {
    "name": ("h1", "goodsIntro_title"),
    "summary": ("div", "goodsIntro_summary"),
    "brand": ("label", "goodsIntro_brand"),
    "rating": ("span", "gbStarGrade_count"),
    "review_count": ("a", "goodsIntro_reviews"),
    "answer_count": ("a", "goodsIntro_faq"),
    "price": ("span", "goodsIntro_price"),
    "discount": ("span", "goodsIntro_priceDiscount"),
}


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def extract_url_id(url):
    match = re.search(r"(?:^|[^A-Za-z0-9])((?:pp|c)_[^/.|]+)[/.|]", url or "")
    return match[1] if match else None


def number(text, pattern, convert=int):
    return convert(text) if text is not None and re.fullmatch(pattern, text) else None


def parse_digits(text, max_value=float("inf")):
    value = number(re.sub("[^0-9]", "", text or ""), ".+")
    return value if value is not None and value <= max_value else None


def moment(text):
    match = re.fullmatch(
        r"([a-z]{3}) (\d\d?),(\d{4})(?: (\d\d?):(\d\d?):(\d\d?))?",
        (text or "").strip(),
        re.ASCII | re.IGNORECASE,
    )
    try:
        month = (
            "jan feb mar apr may jun jul aug sep oct nov dec".split().index(
                match[1].lower()
            )
            + 1
        )
        return datetime(
            int(match[3]),
            month,
            int(match[2]),
            *(int(part or 0) for part in match.groups()[3:]),
        )
    except (TypeError, ValueError):
        return None


class ParsedPage(SimpleNamespace):
    def __init__(self, fetch):
        super().__init__(**vars(fetch))
        self.tree = tree = dom.parse_html(self.html)
        self.order = (self.fetched_at, self.fetch_id)
        self.roots = {
            "item": tree.one("div", "goodsIntro_infoWrap"),
            "review": tree.one("div", id="js-reviewWrap"),
            "catalog": tree.one("ul", "js_seachResultList")
            or tree.one("ul", "brandList_content"),
            "home": tree.one("ul", "headerCate_itemBox"),
        }
        self.root = self.roots.get(self.page_kind, dom.Node())
        self.canonical = tree.one("link", rel="canonical").get("href")
        self.item_id = extract_url_id(self.canonical)
        getattr(self, f"read_{self.page_kind}", lambda: None)()

    def read_home(self):
        links = [item.one("a") for item in self.root.all("li", "headerCate_item")]
        self.menu = [
            (a.get("title"), a.get("href")) for a in links if a.get("href") is not None
        ]
        self.departments = {link for link in self.menu if link[0] not in SKIPPED_TITLES}

    def read_catalog(self):
        hrefs = [
            item.one("a").get("href") for item in self.root.all("li", "gbGoodsItem")
        ]
        self.entries = [href for href in hrefs if href is not None]
        link = self.tree.one("div", "cateMain_pages").one("a", "pageNext")
        self.next_url = None if link.has_class("disable") else link.get("href")
        self.sort_box = self.tree.one("p", "js-SortItemBox")
        self.newest_url = next(
            (
                a.get("href")
                for a in self.sort_box.all("a", "js-orderItem")
                if "New" in a.text
            ),
            None,
        )

    def read_item(self):
        self.texts = {
            name: self.root.one(*selector).text
            for name, selector in PRODUCT_ELEMENTS.items()
        }
        self.crumbs = []
        for link in self.tree.all("a", "cGoodsCrumb_itemLink", itemprop="item")[:3]:
            span, href = link.one("span"), link.get("href")
            self.crumbs.append(
                (extract_url_id(href), span.text.strip().replace("\\", ""), href)
                if span
                else (extract_url_id(href), None, None)
            )
        self.sound = bool(self.crumbs) and all(
            None not in crumb for crumb in self.crumbs
        )
        self.complete = self.sound and self.texts["name"] is not None
        text = (self.texts["price"] or "").replace("\n", "")
        match = re.search(r"[0-9][0-9,]*(\.[0-9]+)?", text)
        self.price = float(match[0].replace(",", "")) if match else None
        self.symbol = (
            ((text[: match.start()] + text[match.end() :]).strip() or "$")
            if match
            else None
        )

    def read_review(self):
        button = (
            self.tree.one("div", "goodsReviews_pageWrap")
            .one("div", "gbPaging")
            .one("a", data_goto="next")
        )
        self.has_next = bool(button) and not button.has_class("disabled")
        self.reviews = []
        for item in self.tree.all("li", "goodsReviews_item") if self.root else []:
            name = item.one("strong", "goodsReviews_itemUserName").text
            user_id = (
                None
                if name is None
                else number(item.get("data-review-id"), "[0-9]{1,18}")
            )
            time_text = item.one("p", "goodsReviews_itemTime").text
            self.reviews.append(
                SimpleNamespace(
                    node=item,
                    name=name,
                    user_id=user_id,
                    time_text=time_text,
                    time=moment(time_text),
                )
            )


class ReferenceShop:
    """Reference implementation with one method per query, each yielding that query's expected rows."""

    def __init__(self, folder):
        def read_rows(name):
            return [
                SimpleNamespace(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        self.pages = sorted(
            map(ParsedPage, {f.fetch_id: f for f in read_rows("shop_pages")}.values()),
            key=lambda page: page.order,
        )
        self.runs = {run.run_id: run for run in read_rows("crawl_runs")}
        self.codes = {
            row.symbol: row.currency_type for row in read_rows("currency_symbols")
        }
        self.products = {row.item_id: row for row in read_rows("products")}
        self.category_ids = {row.category_id for row in read_rows("categories")}
        self.links = grouped(read_rows("product_categories"), lambda row: row.item_id)
        dated_reviews = grouped(
            (row for row in read_rows("reviews") if row.post_timestamp),
            lambda row: row.item_id,
        )
        self.marks = {
            item_id: max(row.post_timestamp for row in group)
            for item_id, group in dated_reviews.items()
        }
        self.current = {
            (
                page.run_id,
                page.page_kind,
                page.url,
                page.page_no if page.page_kind == "review" else None,
            ): page
            for page in self.pages
            if page.html
        }

    def page(self, run_id, kind, url, page_no=None):
        return self.current.get((run_id, kind, url, page_no))

    def run_pages(self, *kinds):
        return sorted(
            (page for page in self.current.values() if page.page_kind in kinds),
            key=lambda page: page.order,
        )

    def rooted(self, kind):
        return [page for page in self.pages if page.page_kind == kind and page.root]

    def fresh(self, page, item_id):
        return [
            r
            for r in page.reviews
            if r.time and (item_id not in self.marks or r.time > self.marks[item_id])
        ]

    def chain(self, run_id, url):
        visited = {}
        while url not in visited and (page := self.page(run_id, "catalog", url)):
            visited[url] = page
            url = page.next_url
        return list(visited.values())

    def product_at(self, run_id, url):
        page = self.page(run_id, "item", url)
        return page if page and page.root and page.item_id else None

    def taken_from(self, run, url, apply_limit=True):
        def iter_products(first_url):
            for listing in self.chain(run.run_id, first_url):
                if not listing.entries:
                    return
                yield from (
                    (listing, item)
                    for href in listing.entries
                    if (item := self.product_at(run.run_id, href))
                )

        start_page = self.page(run.run_id, "catalog", url)
        first_url = (
            url if run.sort_newest is False else start_page and start_page.newest_url
        )
        limit = 50 if run.max_products is None else max(run.max_products, 0)
        return enumerate(
            islice(iter_products(first_url), limit if apply_limit else None), 1
        )

    def build_store_from_crawl(self):
        visits = {}
        for run in self.runs.values():
            home = self.page(run.run_id, "home", run.start_url)
            catalogs = {
                "site": [url for _, url in home.departments] if home else [],
                "catalog": [run.start_url],
            }
            items = [
                item
                for url in catalogs.get(run.run_kind, [])
                for _, (_, item) in self.taken_from(run, url, False)
            ]
            items += (
                [self.product_at(run.run_id, run.start_url)]
                if run.run_kind == "item"
                else []
            )
            visits |= {item.fetch_id: item for item in items if item and item.complete}
        for item_id, items in grouped(
            visits.values(), lambda item: item.item_id
        ).items():
            user_ids = {
                review.user_id
                for item in items
                for review in self.all_reviews_read(item)
                if review.time
            }
            yield item_id, min(item.fetched_at for item in items), self.priced(
                items
            ), len(user_ids - {None})

    def all_reviews_read(self, item):
        for page_no in () if self.runs[item.run_id].with_reviews is False else count():
            page = self.page(item.run_id, "review", item.url, page_no)
            yield from page.reviews if page else ()
            if not (page and page.reviews and page.has_next):
                return

    def scrape_site_load(self):
        for run in self.runs.values():
            if run.run_kind == "site" and (
                home := self.page(run.run_id, "home", run.start_url)
            ):
                for url in {url for _, url in home.departments}:
                    for seq, (_, item) in self.taken_from(run, url):
                        yield run.run_id, url, seq, item.item_id, item.price, item.item_id not in self.products

    def scrape_catalog_load(self):
        for run in self.runs.values():
            for seq, (listing, item) in (
                self.taken_from(run, run.start_url) if run.run_kind == "catalog" else ()
            ):
                is_new = item.item_id not in self.products
                yield run.run_id, seq, listing.url, item.item_id, item.price, self.codes.get(
                    item.symbol
                ), is_new

    def fresh_reviews_read(self, run, item):
        for page_no in range(
            0
            if run.with_reviews is False
            else 10 if run.review_limit is None else run.review_limit
        ):
            page = self.page(run.run_id, "review", item.url, page_no)
            new_reviews = self.fresh(page, item.item_id) if page else []
            yield from new_reviews
            if not new_reviews or not page.has_next:
                return

    def scrape_item_load(self):
        for run in self.runs.values():
            if run.run_kind == "item" and (
                item := self.product_at(run.run_id, run.start_url)
            ):
                user_ids = {
                    review.user_id for review in self.fresh_reviews_read(run, item)
                } - {None}
                yield run.run_id, item.item_id, item.price, item.item_id not in self.products, len(
                    user_ids
                )
            elif run.run_kind == "item":
                yield run.run_id, None, None, None, 0

    def priced(self, pages):
        return sum(bool(page.price) and page.symbol in self.codes for page in pages)

    def load_fetched_pages(self):
        items, reviews = (
            grouped(self.rooted(kind), lambda page: page.item_id)
            for kind in ("item", "review")
        )
        for item_id in {*items, *reviews} - {None}:
            stored = self.products.get(item_id)
            complete_pages = [page for page in items[item_id] if page.complete]
            if stored or complete_pages:
                category_ids = {
                    page.crumbs[-1][0] for page in items[item_id] if page.sound
                }
                new_links = category_ids - {
                    link.category_id for link in self.links[item_id]
                }
                user_ids = {
                    r.user_id
                    for page in reviews[item_id]
                    for r in self.fresh(page, item_id)
                } - {None}
                category = (
                    stored.granular_cat_id
                    if stored
                    else complete_pages[0].crumbs[-1][0]
                )
                yield item_id, not stored, category, len(new_links), self.priced(
                    items[item_id]
                ), len(user_ids)

    def stream_page_load(self):
        complete_pages = (
            page for page in self.rooted("item") if page.complete and page.item_id
        )
        for item_id, pages in grouped(
            complete_pages, lambda page: page.item_id
        ).items():
            stored = self.products.get(item_id)
            first_seen = (
                (stored.first_seen_at, stored.granular_cat_id)
                if stored
                else (pages[0].fetched_at, pages[0].crumbs[-1][0])
            )
            categories = {page.crumbs[-1][0] for page in pages} | {
                link.category_id for link in self.links[item_id]
            }
            yield item_id, not stored, *first_seen, len(categories), self.priced(pages)

    def ingest_page_files(self):
        latest = {
            (page.run_id, page.url, page.page_kind, page.page_no): page.fetch_id
            for page in self.pages
            if page.html
        }
        latest_ids = set(latest.values())
        for page in self.pages:
            actual_kind = (
                None
                if page.root
                else next((kind for kind, root in page.roots.items() if root), None)
            )
            status = (
                "empty"
                if not page.html
                else "ok" if page.root else "wrong_kind" if actual_kind else "no_root"
            )
            yield page.fetch_id, page.page_kind, page.fetched_at.date(), status, actual_kind, page.fetch_id in latest_ids

    def quarantine_pages(self):
        for page in self.pages:
            checks = {"empty": not page.html, "no_root": not page.root}
            if page.page_kind == "catalog":
                checks["no_entries"] = not page.entries
            if page.page_kind in ("item", "review"):
                checks["no_item_id"] = page.item_id is None
            if page.page_kind == "item":
                checks |= {
                    "no_name": page.texts["name"] is None,
                    "no_category": not page.crumbs,
                    "bad_category": not page.sound,
                }
                checks["bad_price"] = (
                    page.texts["price"] is not None and page.price is None
                )
            for reason in [reason for reason, failed in checks.items() if failed][:1]:
                yield page.fetch_id, page.url, page.page_kind, reason

    def extract_departments(self):
        links = [
            (link, page.fetched_at)
            for page in self.rooted("home")
            for link in page.departments
        ]
        for link, occurrences in grouped(links, lambda row: row[0]).items():
            yield *link, len(occurrences), occurrences[-1][1]

    def extract_catalog_entries(self):
        for page in self.rooted("catalog"):
            for entry_no, url in enumerate(page.entries, 1):
                yield page.fetch_id, entry_no, page.url, url, url.rpartition("/")[
                    2
                ].rpartition(".")[0] or None

    def extract_catalog_navigation(self):
        for page in self.pages:
            if page.page_kind == "catalog" and page.html:
                yield page.fetch_id, page.next_url, bool(page.sort_box), page.newest_url

    def extract_products(self):
        for page in self.rooted("item"):
            name, summary, brand, rating, reviews, answers, *_ = page.texts.values()
            name = name and name.strip().replace("\n", "")
            brand = brand and re.sub("(Brand:)?\n", "", brand).strip()
            rating = number(
                rating and rating.replace("\n", "").strip(), r"[0-9]+(\.[0-9]+)?", float
            )
            counts = (parse_digits(text, 2**31 - 1) for text in (reviews, answers))
            yield page.fetch_id, page.item_id, page.canonical, name, summary, brand, rating, *counts

    def extract_category_paths(self):
        for page in self.rooted("item"):
            tiers = {
                tier: crumb
                for tier, crumb in zip(("main", "middle", "granular"), page.crumbs)
                if crumb[0]
            }
            if tiers:
                tiers["granular"] = list(tiers.values())[-1]
            yield from ((page.fetch_id, tier, *crumb) for tier, crumb in tiers.items())

    def extract_prices(self):
        for page in self.rooted("item"):
            if page.texts["price"] is not None:
                discount = parse_digits(page.texts["discount"])
                yield page.fetch_id, page.price, page.symbol, self.codes.get(
                    page.symbol
                ), (None if discount is None else float(discount))

    def extract_reviews(self):
        for page in self.rooted("review"):
            for review_no, review in enumerate(page.reviews, 1):
                node = review.node
                lines = [
                    block.one(tag).text
                    for block in node.all("dl", "goodsReviews_itemCont")
                    for tag in ("dt", "dd")
                ]
                yield (
                    page.fetch_id,
                    review_no,
                    page.item_id,
                    review.user_id,
                    None if review.user_id is None else review.name,
                    node.one("strong", "goodsReviews_itemTitleText").text,
                    number(
                        node.one("i", "rating_full").get("data-index"), "[0-9]{1,9}"
                    ),
                    node.one("span", "goodsReviews_itemAttrEach").text,
                    "".join(f"\n{line}" for line in lines if line is not None),
                    review.time,
                )

    def parse_review_times(self):
        texts = (
            r.time_text.strip()
            for page in self.rooted("review")
            for r in page.reviews
            if r.time_text is not None
        )
        return (
            (text, occurrences, moment(text))
            for text, occurrences in Counter(texts).items()
        )

    def discover_linked_ids(self):
        links = (
            (extract_url_id(a.get("href")), page.fetch_id)
            for page in self.pages
            for a in page.tree.all("a")
        )
        for entity_id, occurrences in grouped(links, lambda link: link[0]).items():
            if entity_id:
                kind, stored_ids = (
                    ("product", self.products)
                    if entity_id.startswith("pp_")
                    else ("category", self.category_ids)
                )
                yield entity_id, kind, len(occurrences), len(
                    set(occurrences)
                ), entity_id in stored_ids

    def field_fill_rates(self):
        for day, pages in grouped(
            self.rooted("item"), lambda page: page.fetched_at.date()
        ).items():
            records = [
                {
                    **page.texts,
                    "canonical_url": page.canonical,
                    "crumbs": page.crumbs or None,
                }
                for page in pages
            ]
            for field in records[0]:
                non_null_count = sum(record[field] is not None for record in records)
                yield day, field, len(pages), non_null_count, non_null_count / len(
                    pages
                )

    def walk_catalogs(self):
        next_links = {
            (page.run_id, page.next_url) for page in self.run_pages("catalog")
        }
        for start in self.run_pages("catalog"):
            if (start.run_id, start.url) not in next_links:
                for depth, page in enumerate(self.chain(start.run_id, start.url)):
                    yield start.run_id, start.url, depth, page.url, len(page.entries)

    def catalog_chain_ends(self):
        for page in self.run_pages("catalog"):
            *earlier_pages, last_page = self.chain(page.run_id, page.url)
            next_page = self.page(page.run_id, "catalog", last_page.next_url)
            outcome = (
                "end"
                if last_page.next_url is None
                else "loop" if next_page else "missing"
            )
            yield page.run_id, page.url, len(earlier_pages) + 1, last_page.url, outcome

    def walk_review_pages(self):
        for run_id, url in {
            (page.run_id, page.url) for page in self.pages if page.page_kind == "review"
        }:
            limit = self.runs[run_id].review_limit if run_id in self.runs else None
            review_counts = []
            for page_no in count():
                page = self.page(run_id, "review", url, page_no)
                if page_no >= (10 if limit is None else limit):
                    reason = "limit"
                elif not page or not page.reviews:
                    reason = "empty" if page else "missing"
                else:
                    review_counts.append(len(page.reviews))
                    reason = None if page.has_next else "last"
                if reason:
                    break
            yield run_id, url, len(review_counts), sum(review_counts), reason

    def crawl_reach(self):
        for run_id, pages in grouped(
            self.run_pages("home", "catalog", "item"), lambda page: page.run_id
        ).items():
            hops, frontier = {}, (
                {self.runs[run_id].start_url} if run_id in self.runs else set()
            )
            while frontier:
                hops |= dict.fromkeys(frontier, max(hops.values(), default=-1) + 1)
                reached = [page for page in pages if page.url in frontier]
                frontier = {
                    url
                    for page in reached
                    if page.page_kind == "home"
                    for _, url in page.menu
                }
                frontier |= {
                    url
                    for p in reached
                    if p.page_kind == "catalog"
                    for url in (*p.entries, p.next_url, p.newest_url)
                }
                frontier -= {None, *hops}
            yield from (
                (run_id, url, hops.get(url)) for url in {page.url for page in pages}
            )

    def fetch_frontier(self):
        referrers_by_target = defaultdict(list)
        for page in self.pages:
            if page.page_kind == "home":
                targets = [(url, "catalog") for _, url in page.departments]
            elif page.page_kind == "catalog":
                targets = [
                    (page.next_url, "catalog"),
                    (page.newest_url, "catalog"),
                    *((url, "item") for url in page.entries),
                ]
            else:
                continue
            for target in targets:
                referrers_by_target[target].append(page)
        attempts = grouped(self.pages, lambda page: (page.url, page.page_kind))
        for target, referrers in referrers_by_target.items():
            if target[0] is not None and not any(
                page.html for page in attempts[target]
            ):
                yield *target, len({page.url for page in referrers}), referrers[
                    -1
                ].fetched_at, len(attempts[target])

    def catalog_listing_changes(self):
        for url, pages in grouped(
            (page for page in self.run_pages("catalog") if page.entries),
            lambda page: page.url,
        ).items():
            for prev, curr in zip(pages, pages[1:]):
                old, new = set(prev.entries), set(curr.entries)
                unmoved = sum(
                    prev.entries.index(entry) == curr.entries.index(entry)
                    for entry in old & new
                )
                yield curr.run_id, url, prev.run_id, len(new - old), len(
                    old - new
                ), len(old & new) - unmoved, unmoved

    def crawl_run_report(self):
        pages_by_run = grouped(self.pages, lambda page: page.run_id)
        for run in self.runs.values():
            pages = pages_by_run[run.run_id]
            reviews = [
                review
                for page in pages
                if page.page_kind == "review"
                for review in page.reviews
            ]
            yield (
                run.run_id,
                run.run_kind,
                len(pages),
                sum(not page.html for page in pages),
                sum(bool(page.html) and not page.root for page in pages),
                len(
                    {
                        page.item_id
                        for page in pages
                        if page.page_kind == "item" and page.root
                    }
                    - {None}
                ),
                len(reviews),
                sum(review.time is None for review in reviews),
                max((page.fetched_at for page in pages), default=None),
            )


@cache
def shop(folder):
    return ReferenceShop(folder)
