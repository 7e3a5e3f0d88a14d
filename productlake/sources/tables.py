"""Table definitions for the store: schemas, primary keys, required columns, string length limits and foreign keys.

Parquet does not enforce these constraints, so the jobs enforce them based on these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition. Every row also carries the ``load_id`` of the load that wrote it.

    A table is either partitioned by ``partition_by`` or, once compaction finds it large, hash-bucketed by
    ``bucket_by``, its lookup columns. If ``is_numbered`` is set, the store assigns its surrogate keys.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, "Table"] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    is_numbered: bool = False

    @property
    def stored_columns(self) -> dict[str, str]:
        """All columns in the order Spark reads them back, with partition columns last."""
        data_columns = {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in self.partition_by
        }
        return {
            **data_columns,
            "load_id": "string",
            **{name: self.columns[name] for name in self.partition_by},
        }

    @property
    def schema(self) -> str:
        """The stored columns as a DDL schema string."""
        return to_ddl(self.stored_columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match this table's schema. Missing columns are derived or set to null."""
        expressions = {**self.derived, **{name: name for name in rows.columns}}
        casts = (
            f"CAST({expressions.get(name, 'NULL')} AS {sql_type}) AS {name}"
            for name, sql_type in self.stored_columns.items()
        )
        return rows.selectExpr(*casts)

    def fit(self, rows: DataFrame) -> DataFrame:
        """Truncate strings to this table's length limits. Ids have no limit, as truncation could cause collisions."""
        return rows.selectExpr(
            *(
                (
                    f"left({name}, {self.widths[name]}) AS {name}"
                    if name in self.widths
                    else name
                )
                for name in rows.columns
            )
        )


def _category_table(
    tier: str, parent: Table | None = None, parent_required: bool = False
) -> Table:
    return Table(
        f"{tier}_categories",
        dict(
            category_id="string",
            category_name="string",
            category_url="string",
            parent_category_id="string",
        ),
        key=("category_id",),
        required=(
            "category_id",
            "category_name",
            "category_url",
            *(["parent_category_id"] if parent_required else []),
        ),
        widths=dict(category_name=100, category_url=200),
        parents=dict(parent_category_id=parent) if parent else {},
    )


MAIN_CATEGORIES = _category_table("main")
MIDDLE_CATEGORIES = _category_table("middle", MAIN_CATEGORIES, parent_required=True)
GRANULAR_CATEGORIES = _category_table("granular", MIDDLE_CATEGORIES)
CATEGORY_TABLES_BY_TIER = {
    "main": MAIN_CATEGORIES,
    "middle": MIDDLE_CATEGORIES,
    "granular": GRANULAR_CATEGORIES,
}

# In the tables below, source_id identifies the record, fetch or response that a row came from.
PRODUCTS = Table(
    "products",
    dict(
        item_id="string",
        item_name="string",
        item_url="string",
        first_seen_at="timestamp_ntz",
        granular_cat_id="string",
        item_description="string",
        item_brand="string",
        item_rating="float",
        customer_reviews_count="int",
        customer_answer_count="int",
        source_id="bigint",
    ),
    key=("item_id",),
    required=("item_id", "item_name", "item_url", "first_seen_at", "granular_cat_id"),
    widths=dict(item_name=200, item_url=200, item_brand=50),
    parents=dict(granular_cat_id=GRANULAR_CATEGORIES),
    bucket_by=("item_id",),
)

PRODUCT_CATEGORIES = Table(
    "product_categories",
    dict(item_id="string", category_id="string"),
    key=("item_id", "category_id"),
    required=("item_id", "category_id"),
    parents=dict(item_id=PRODUCTS, category_id=GRANULAR_CATEGORIES),
    bucket_by=("item_id",),
)

PRICES = Table(
    "prices",
    dict(
        price_id="bigint",
        item_id="string",
        price="double",
        currency_type="string",
        scrape_timestamp="timestamp_ntz",
        discount_percentage="float",
        source_id="bigint",
        scrape_month="date",
    ),
    key=("price_id",),
    required=("price_id", "item_id", "price", "currency_type"),
    parents=dict(item_id=PRODUCTS),
    derived=dict(scrape_month="trunc(CAST(scrape_timestamp AS date), 'month')"),
    partition_by=("scrape_month",),
    is_numbered=True,
)

# Despite its name, user_id is the source site's review id; 0 means unknown.
REVIEWS = Table(
    "reviews",
    dict(
        review_id="bigint",
        item_id="string",
        user_id="bigint",
        user_name="string",
        review_title="string",
        review_rating="int",
        review_attributes="string",
        review_text="string",
        post_timestamp="timestamp_ntz",
        source_id="bigint",
        scraped_at="timestamp_ntz",
    ),
    key=("review_id",),
    required=("review_id", "item_id", "user_id"),
    widths=dict(user_name=100, review_title=300, review_attributes=200),
    parents=dict(item_id=PRODUCTS),
    bucket_by=("item_id",),
    is_numbered=True,
)

REVIEW_LANGUAGES = Table(
    "review_languages",
    dict(
        tag_id="bigint",
        review_id="bigint",
        detected_language="string",
        certainty_percentage="int",
        source_id="bigint",
    ),
    key=("tag_id",),
    required=("tag_id", "review_id"),
    parents=dict(review_id=REVIEWS),
    bucket_by=("review_id",),
    is_numbered=True,
)

PRODUCT_TABLES = (
    *CATEGORY_TABLES_BY_TIER.values(),
    PRODUCTS,
    PRODUCT_CATEGORIES,
    PRICES,
    REVIEWS,
)
STORE_TABLES = (*PRODUCT_TABLES, REVIEW_LANGUAGES)

FETCH_COLUMNS = dict(
    fetch_id="bigint",
    run_id="bigint",
    url="string",
    page_kind="string",
    page_no="int",
    fetched_at="timestamp_ntz",
    html="string",
)

QUARANTINED_PAGES = Table(
    "quarantined_pages",
    dict(FETCH_COLUMNS, reason="string"),
    key=("fetch_id",),
    bucket_by=("fetch_id",),
)

# The record column holds the full rejected row as JSON so that it can be fixed and reloaded.
QUARANTINED_RECORDS = Table(
    "quarantined_records",
    dict(feed="string", record_key="string", reason="string", record="string"),
    key=("feed", "record_key", "reason"),
    bucket_by=("record_key",),
)
