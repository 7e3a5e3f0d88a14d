"""Generate a small synthetic shop dataset with deliberately malformed pages, records and API responses.

Values are sampled from short lists, so ties, duplicates, cycles and orphaned records are common.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLE_NAMES = (
    "crawl_runs shop_pages scraped_products scraped_reviews language_replies currency_symbols "
    "categories products product_categories prices reviews review_languages documents"
).split()

NAN, INFINITY = float("nan"), float("inf")
HOME_URL = "https://shop.test/"
ITEM_IDS = [f"pp_{n}" for n in range(1, 25)]
CATEGORY_IDS = [f"c_{n}" for n in range(1, 13)]
CATALOG_URLS = [f"/list/{n}.html?view=grid&page={n}" for n in range(12)]
TEXTS = [
    "",
    " ",
    "12345 !!",
    "é",
    "no",
    "\nPros:\ngood lamp, works well",
    "GOOD LAMP WORKS WELL",
    "the lamp broke at once",
    "\nbonne lampe, très utile",
    "la lampe est cassée",
    "очень хорошая лампа",
    "🙂🙂🙂 good",
    "1" * 100 + " good",
    "🙂 très " * 40,
]
NUMBER_TEXTS = [
    None,
    "",
    "4",
    "4.5",
    "4,5",
    "4.",
    "n/a",
    " 3",
    "3\n",
    "007",
    "-1",
    "1e3",
    "٣",
    "2147483647",
    "2147483648",
    "9" * 20,
]
TIME_TEXTS = [
    "Mar 5,2024",
    "MAR 10,2024 2:30:00",
    "apr 09,2024 9:8:7",
    "\n May 1,2024&nbsp;",
    "Jun 1,2024",
    "Jun 2,2024",
    "Jul 4,2024",
    "Feb 30,2024",
    "Mar 5, 2024",
    "Jun 1,2024 24:00:00",
    "Jun 1,2024 1:2:60",
    "Foo 1,2024",
    "Jan 1,0000",
    "yesterday",
    "",
]
PRICE_TEXTS = [
    "$12.50",
    "12",
    "1,234.56&nbsp;€",
    "DKr.99.50",
    "\n<b>$</b>\n3\n.5 ",
    "руб.100",
    "0.00",
    "Zk5",
    "sold out",
    "",
    "$5 - $7",
]
REPLY_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "[]",
    "true",
    '{"success": tr',
    '{"success": "true"}',
    '{"results": []}',
    "{'success': true}",
    '{"success": true} trailing',
    '{"success": true}, 1',
    '{"success": true}, 1]',
    ' {"success": true} ',
    '{"success": null}',
    '{"success": true, "results": []}',
    '{"success": true, "results": [null]}',
    '{"success": true, "results": {"a": 1}}',
    '{"success": true, "results": [{}], "error": {"code": 104}}',
    '{"success": false}',
    '{"success": false, "error": "x"}',
    '{"success": false, "error": {"code": 104}}',
    '{"success": false, "error": {"code": 106}}',
]


def item_url(item_id):
    return f"/magnetic_lamp/{item_id}.html"


class ShopDataGenerator(random.Random):
    def maybe(self, value, fallback=None, chance=0.88):
        return value if self.random() < chance else fallback

    def part(self, markup):
        return self.maybe(markup, "")

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def item(self):
        return ITEM_IDS[0] if self.random() < 0.33 else self.choice(ITEM_IDS)

    def time(self):
        """Return a random timestamp around a DST transition. Ties and gaps of exactly 30 days are common."""
        return datetime(2024, 3, 10, 2, 30) + timedelta(
            days=10 * self.randint(-4, 5), microseconds=self.choice([0, 0, 1])
        )

    def price(self):
        return self.choice(
            [5.0, 5.0, 5.0, 6.5, 6.5, 4.0, 50.0, 500.0, 0.05, 0.0, -1.0, NAN, INFINITY]
        )

    def link(self, url, attributes=""):
        return f"<a {attributes} {self.maybe(f'href="{url.replace("&", "&amp;")}"', '', 0.95)}>"

    def home_page(self, _):
        def make_entry():
            title = self.part(
                f"title='{self.choice(['Fashion', 'fashion', 'Top Brands', ' Tools', 'A &amp; B'])}'"
            )
            return f"<li class='headerCate_item'>{self.part(self.link(self.choice(CATALOG_URLS), title) + 'x</a>')}</li>"

        return f"<UL CLASS=headerCate_itemBox>{''.join(make_entry() for _ in range(6))}</UL>{make_entry()}"

    def catalog_page(self, _):
        def make_entry():
            url = self.maybe(
                item_url(self.item()),
                self.choice(["", "pp_1", "/a.b/", "/x/pp_2.html?v=1.5"]),
            )
            link = self.part(self.link(url) + "<img src=x></a>")
            return (
                f'<li data-tip="a > b" class="x gbGoodsItem">{link}{self.part("</li>")}'
            )

        def make_sort_link():
            label = self.choice(["Renewed", "<b>New</b>est", "New"])
            return (
                self.link(self.choice(CATALOG_URLS), "class=js-orderItem")
                + label
                + "</a>"
            )

        list_classes = self.sample(
            ["js_seachResultList", "brandList_content"], self.randint(1, 2)
        )
        next_class = self.maybe(
            "pageNext", self.choice(["pageNext disable", "pageNext disabled-hint"])
        )
        return (
            self.part(
                f"<p class='js-SortItemBox'>{make_sort_link()}{make_sort_link()}</p>"
            )
            + "".join(
                f"<ul class='{name}'>{''.join(self.some(make_entry, 6))}</ul>"
                for name in list_classes
            )
            + self.part(
                f"<div class=cateMain_pages>{self.link(self.choice(CATALOG_URLS), f'class="{next_class}"')}</a></div>"
            )
        )

    def canonical(self, url):
        return self.maybe(
            f'<link href="{self.maybe(url, item_url(self.item()))}" rel=canonical>',
            "<link rel=canonical href=/x>",
            0.95,
        )

    def item_page(self, url):
        def make_breadcrumb():
            href = self.maybe(f"/tools-c_{self.randint(1, 16)}/", "/sale/", 0.95)
            label = self.maybe("<span> Maker\\'s\n</span>", "", 0.95)
            return (
                self.link(href, "class=cGoodsCrumb_itemLink itemprop=item")
                + label
                + "</a>"
            )

        fields = [
            f"<h1 class=goodsIntro_title>{self.choice(['', '\n Big\nlamp&nbsp;', 'L' * 250])}</h1>",
            "<div class=goodsIntro_summary> bright <!-- no --><b>and &lt;5W </div>",
            f"<label class=goodsIntro_brand>{self.choice(['\nBrand:\n <a>Lumo</a>\n', 'Brand: Lumo', ''])}</label>",
            f"<span class=gbStarGrade_count>{self.choice(NUMBER_TEXTS[1:])}</span>",
            f"<a class=goodsIntro_reviews>{self.choice(NUMBER_TEXTS[1:])} reviews</a>",
            f"<a class=goodsIntro_faq>{self.choice(NUMBER_TEXTS[1:])}</a>",
            f"<span class=goodsIntro_price>{self.choice(PRICE_TEXTS)}</span>",
            f"<span class=goodsIntro_priceDiscount>{self.choice(['-15% OFF', '1.5', 'sale'])}</span>",
        ]
        info_box = f"<div class=goodsIntro_infoWrap>{''.join(map(self.part, fields))}{self.part('</div>')}"
        return (
            self.canonical(url)
            + "".join(self.some(make_breadcrumb, 4))
            + info_box
            + "<span class=goodsIntro_price>$1</span>"
        )

    def review_page(self, url):
        def make_text_block():
            lines = self.maybe("<dt>Pros:</dt>", "", 0.5) + self.part(
                "<dd> ok &amp; </dd><dd>no</dd>"
            )
            return f"<dl class=goodsReviews_itemCont>{lines}</dl>"

        def make_review():
            site_review_id = self.maybe(
                self.randint(0, 40), self.choice(["", "n/a", "9" * 19])
            )
            fields = [
                f"<strong class=goodsReviews_itemUserName>{self.choice(['', 'Sam', 'N' * 120])}</strong>",
                "<strong class=goodsReviews_itemTitleText> Fine </strong>",
                f"<i class=rating_full data-index='{self.choice(NUMBER_TEXTS[1:])}'></i>",
                "<span class=goodsReviews_itemAttrEach>Red</span><span class=goodsReviews_itemAttrEach>XL</span>",
                f"<p class=goodsReviews_itemTime>{self.choice(TIME_TEXTS[:7] + TIME_TEXTS)}</p>",
            ]
            content = "".join([*map(self.part, fields), *self.some(make_text_block, 2)])
            return f"<li class=goodsReviews_item data-review-id='{site_review_id}'>{content}</li>"

        next_button = f"<a data-goto=next {self.maybe('', 'class="x disabled"')}></a>"
        pagination = self.part(
            f"<div class=goodsReviews_pageWrap><div class=gbPaging>{next_button}</div></div>"
        )
        return f"{self.canonical(url)}<div id=js-reviewWrap></div><ul>{''.join(self.some(make_review, 6))}</ul>{pagination}"

    def html(self, kind, url):
        decoys = "<!-- <div class=goodsIntro_infoWrap> --><script>s='<div id=js-reviewWrap><a href=/pp_0/>'</script>"
        rendered_kind = self.maybe(
            kind,
            self.choice(["home", "catalog", "item", "review"]),
            0.95 if kind != "help" else 0,
        )
        return self.maybe(
            decoys + getattr(self, f"{rendered_kind}_page")(url),
            self.choice([None, "", " \n", "<h1>503</h1>"]),
        )

    def crawl(self):
        runs, fetches = [], []
        for run_id in range(1, 20):
            kind = ["site", "catalog", "item", "item"][run_id % 4]
            start_url = {
                "site": HOME_URL,
                "catalog": self.choice(CATALOG_URLS),
                "item": item_url(self.item()),
            }[kind]
            product_urls = (
                [start_url]
                if kind == "item"
                else [item_url(item_id) for item_id in self.sample(ITEM_IDS, 16)]
            )
            pages_to_fetch = [
                ("item", url, self.maybe(None, 1)) for url in product_urls
            ] + [("help", "/help", None)]
            pages_to_fetch += [
                ("review", url, page_no)
                for url in product_urls[:4]
                for page_no in (None, -1, 0, 1, 2, 3)
            ]
            pages_to_fetch += (
                []
                if kind == "item"
                else [
                    ("home", HOME_URL, None),
                    ("catalog", HOME_URL, None),
                    *(("catalog", url, None) for url in CATALOG_URLS),
                ]
            )
            for page_kind, url, page_no in pages_to_fetch:
                for _ in range(self.maybe(self.choice([1, 1, 2]), 0, 0.93)):
                    fetches.append(
                        (
                            len(fetches),
                            run_id,
                            url,
                            page_kind,
                            page_no,
                            self.time(),
                            self.html(page_kind, url),
                        )
                    )
            options = (
                self.choice([None, 0, 1, 3, 7]),
                self.choice([None, None, 0, 1, 3]),
                *self.choices([None, True, False], k=2),
            )
            runs.append(
                (run_id if run_id < 19 else 99, kind, start_url, *options, self.time())
            )
        return runs, fetches

    def product_record(self, scrape_id):
        def make_category():
            name = self.choice(["Lamps", "Tools", "", "N" * 150])
            entry = dict(
                id=f"c_{self.randint(1, 16)}",
                name=name,
                url="/c/" + "u" * self.choice([1, 300]),
            )
            return self.maybe(
                {key: self.maybe(value, chance=0.97) for key, value in entry.items()},
                chance=0.97,
            )

        return dict(
            scrape_id=scrape_id,
            scraped_at=self.time(),
            item_id=self.maybe(self.maybe(self.item(), "pp_" + "9" * 60)),
            item_name=self.maybe(self.choice(["Lamp", "", "🙂" * 250])),
            item_url=self.maybe("/u" * self.choice([1, 150])),
            category_path=self.maybe(self.some(make_category, 4)),
            description=self.maybe(self.choice(TEXTS)),
            brand=self.choice([None, "Lumo", "B" * 70]),
            **dict(
                zip(
                    ["rating", "customer_reviews_count", "customer_answer_count"],
                    self.choices(NUMBER_TEXTS, k=3),
                )
            ),
            price=self.maybe(self.price()),
            currency_symbol=self.choice(["$", "$", "$", "€", "DKr.", "dkr.", "", None]),
            discount=self.choice(NUMBER_TEXTS),
        )

    def review_records(self):
        record_ids = count()
        for scrape_id in self.choices(range(220), k=60):
            item_id, scraped_at = self.item(), self.time()
            sampled_pages = (
                self.choices([-1, 0, 0, 0, 1, 1, 2, 10], k=self.randint(1, 8))
                if scrape_id % 9
                else None
            )
            for page_no in sampled_pages or range(12):
                yield dict(
                    record_id=next(record_ids),
                    scrape_id=scrape_id,
                    scraped_at=self.maybe(scraped_at, self.time()),
                    item_id=self.maybe(item_id, self.choice([None, self.item()])),
                    page_no=page_no,
                    user_id=self.maybe(self.randint(0, 40)),
                    user_name=self.choice([None, "Sam", "N" * 120]),
                    review_title=self.choice([None, "", "T" * 310]),
                    review_rating=self.choice(NUMBER_TEXTS),
                    review_attributes=self.choice([None, "A" * 210]),
                    review_text=self.choice(TEXTS),
                    post_timestamp=self.maybe(
                        self.time() + timedelta(days=self.choice([0, 0, 100]))
                    ),
                )

    def stored_category(self, category_id, tier):
        return dict(
            category_id=category_id,
            tier=tier,
            category_name=self.choice(["Lamps", "N" * 100]),
            category_url="/c/",
            parent_category_id=(
                None
                if tier == "main"
                else self.maybe(self.choice(CATEGORY_IDS), chance=0.8)
            ),
        )

    def stored_product(self, item_id):
        return dict(
            item_id=item_id,
            item_name="Lamp",
            item_url=item_url(item_id),
            first_seen_at=self.time(),
            granular_cat_id=self.choice(CATEGORY_IDS),
            item_description=self.maybe(self.choice(TEXTS)),
            item_brand=self.choice([None, "", "Lumo", " LUMO\xa0", "Élan"]),
            item_rating=self.choice([None, 4.5, NAN]),
            customer_reviews_count=self.choice([None, 0, 30]),
        )

    def stored_price(self, index):
        return dict(
            price_id=index - 5,
            item_id=self.item(),
            price=self.price(),
            currency_type=self.choice(["USD", "USD", "EUR"]),
            scrape_timestamp=self.maybe(self.time()),
            discount_percentage=self.choice(
                [None, 0.0, 10.0, 10.0, -5.0, NAN, INFINITY]
            ),
        )

    def stored_review(self, index):
        return dict(
            review_id=index - 5,
            item_id=self.choice(ITEM_IDS[:1] * 5 + ITEM_IDS[::2]),
            user_id=self.maybe(self.randint(0, 30), 0),
            user_name=self.choice(
                [None, " ", "Sam", " SAM\N{IDEOGRAPHIC SPACE}", f"u{index}"]
            ),
            review_title=self.maybe("Fine"),
            review_rating=self.choice([None, 0, 1, 2, 3, 4, 5, 6]),
            review_text=self.maybe(self.choice(TEXTS)),
            post_timestamp=self.maybe(self.time()),
        )

    def reply_body(self):
        results = [
            {
                "language_name": self.choice(["English", "French"]),
                "percentage": self.choice([50, 86.5, 87.5, 99.49]),
            }
            for _ in "ab"
        ]
        return self.maybe(
            json.dumps(
                {"results": results, "success": True}, indent=self.choice([None, 1])
            ),
            self.choice(REPLY_BODIES),
            0.4,
        )

    def delivered(self, rows):
        """Simulate out-of-order, at-least-once delivery by duplicating some rows and shuffling the result."""
        rows = [*rows, *self.sample(rows, len(rows) // 8)]
        self.shuffle(rows)
        return rows

    def tables(self):
        runs, fetches = self.crawl()
        return dict(
            crawl_runs=runs,
            shop_pages=self.delivered(fetches),
            scraped_products=self.delivered(
                [self.product_record(n) for n in range(200)]
            ),
            scraped_reviews=self.delivered(list(self.review_records())),
            language_replies=self.delivered(
                [
                    (n, n % 7, self.randint(0, 320), self.time(), self.reply_body())
                    for n in range(300)
                ]
            ),
            currency_symbols=[
                ("$", "USD"),
                ("€", "EUR"),
                ("DKr.", "DKK"),
                ("руб.", "RUB"),
            ],
            categories=[
                self.stored_category(category_id, tier)
                for tier in ("main", "middle", "granular", "seasonal")
                for category_id in self.sample(CATEGORY_IDS, 10)
            ],
            products=[self.stored_product(item_id) for item_id in ITEM_IDS[:15]],
            product_categories=sorted(
                {(self.item(), self.choice(CATEGORY_IDS)) for _ in range(60)}
            ),
            prices=[self.stored_price(index) for index in self.sample(range(500), 500)],
            reviews=[
                self.stored_review(index) for index in self.sample(range(300), 300)
            ],
            review_languages=[
                (
                    n,
                    self.randint(-5, 320),
                    self.choice([None, "English", "French", "it's"]),
                    self.maybe(90),
                )
                for n in range(260)
            ],
            documents=[
                dict(doc_id=n, text=text, lang=[None, "en", "fr"][n % 3])
                for n, text in enumerate(TEXTS)
            ],
        )


def write_shop_dataset(output_dir, tables, like):
    """Write each table as Parquet, using the schemas of the dataset at ``like``.

    Rows may be tuples of all columns or dicts containing a subset of them.
    """
    for name in TABLE_NAMES:
        schema = pq.read_schema(f"{like}/{name}.parquet").remove_metadata()
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)
