"""Jobs that write derived tables. Each version gets its own load id, and existing rows are never modified."""

from pyspark.sql import DataFrame

from productlake.operators import exchange
from productlake.operators.increments import marks
from productlake.operators.revisits import prioritise_revisits
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import PRICES, PRODUCTS, REVIEWS, Table

EXCHANGE_RATES = Table(
    "exchange_rates",
    dict(currency_type="string", rate_month="date", rate="double"),
    key=("load_id", "currency_type", "rate_month"),
)
DOLLAR_PRICES = Table(
    "dollar_prices",
    dict(
        price_id="bigint",
        item_id="string",
        currency_type="string",
        scrape_timestamp="timestamp_ntz",
        rate_month="date",
        rate="double",
        usd_price="double",
    ),
    key=("load_id", "price_id"),
)
REVISIT_LIST = Table(
    "revisit_list",
    dict(
        item_id="string",
        item_url="string",
        newest_review_at="timestamp_ntz",
        last_visit_at="timestamp_ntz",
        price_changes="bigint",
        reviews_gained="bigint",
        expected_missed="double",
        visit_order="bigint",
    ),
    key=("load_id", "item_id"),
)


def convert_prices_to_usd(store: Store, load_id: str) -> DataFrame:
    """Write the shop's monthly exchange rates and the full price history in USD, and return that history."""
    prices = store.read(PRICES)
    store.insert(EXCHANGE_RATES, exchange.estimate_monthly_rates(prices), load_id)
    converted = exchange.convert_prices(prices, store.added_by(EXCHANGE_RATES, load_id))
    store.insert(
        DOLLAR_PRICES,
        converted.withColumnRenamed("converted_price", "usd_price"),
        load_id,
    )
    return store.added_by(DOLLAR_PRICES, load_id).drop("load_id")


def publish_revisit_list(store: Store, load_id: str) -> DataFrame:
    """Write and return the fetcher's list of all products, ranked by revisit priority.

    ``newest_review_at`` is the watermark at which the fetcher stops paginating through a product's reviews.
    """
    reviews = store.read(REVIEWS)
    with Scratch(store.spark) as scratch:
        ranked = prioritise_revisits(
            store.read(PRODUCTS), store.read(PRICES), reviews, scratch
        )
        revisits = ranked.join(
            marks(reviews).withColumnRenamed("mark", "newest_review_at"),
            "item_id",
            "left",
        )
        store.insert(REVISIT_LIST, revisits, load_id)
    return store.added_by(REVISIT_LIST, load_id).drop("load_id")
