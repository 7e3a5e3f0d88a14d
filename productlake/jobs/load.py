"""Load product and review records into the store, parent tables before child tables.

Every row is written with its load id. Loads are idempotent, so rerunning with the same id completes the
remaining work: rows are inserted only if their key is absent, and reviews are filtered against watermarks
that exclude the load's own rows.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.functions.periods import month_start
from productlake.operators import records as shape
from productlake.operators.increments import SITE_REVIEW_KEY, filter_fresh_reviews
from productlake.operators.keyed import count_by, union_all
from productlake.operators.records import ValidatedRecords
from productlake.session import run_in_parallel
from productlake.sources.files import Scratch
from productlake.sources.marks import PRODUCT_WATERMARKS
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCT_TABLES,
    PRODUCTS,
    QUARANTINED_RECORDS,
    REVIEWS,
    STORE_TABLES,
    CATEGORY_TABLES_BY_TIER,
    Table,
)

COMPLETED_MONTHS = Table(
    "finished_months", dict(month_start="date", records="bigint"), key=("load_id",)
)


def count_per_table(
    dfs_by_table: Mapping[str, DataFrame], **conditions: Column
) -> DataFrame:
    """Count the rows that match each condition. Return one row per ``table_name``, including empty tables."""
    flags = [condition.alias(name) for name, condition in conditions.items()]
    flagged_rows = union_all(
        df.select(F.lit(name).alias("table_name"), *flags)
        for name, df in dfs_by_table.items()
    )
    table_names = flagged_rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(dfs_by_table))).alias("table_name")
    )
    return (
        union_all([flagged_rows, table_names])
        .groupBy("table_name")
        .agg(*(F.count_if(name).alias(name) for name in conditions))
    )


def find_missing_products(
    store: Store, records: DataFrame, scratch: Scratch
) -> DataFrame:
    """Materialize the item ids missing from the store. There are usually few, so joining on them avoids a shuffle."""
    item_ids = records.select("item_id").dropna()
    stored_products = store.for_lookup(PRODUCTS, store.read(PRODUCTS, needed=item_ids))
    return scratch.hold(
        item_ids.join(stored_products, "item_id", "left_anti").distinct()
    )


@dataclass(frozen=True)
class Load:
    """A single load into a store. The feed names identify the source of quarantined records."""

    store: Store
    load_id: str
    product_feed: str = "scraped_products"
    review_feed: str = "scraped_reviews"

    def run(
        self,
        product_records: DataFrame,
        review_records: DataFrame | None,
        symbols: DataFrame,
    ) -> None:
        """Load a batch into all seven tables. The inputs are scanned several times, so they should be file-backed."""
        setup_tasks = [] if review_records is None else [self.store.marks.settle]
        run_in_parallel(
            self.store.spark, lambda: self.add_parents(product_records), *setup_tasks
        )
        self.add_details(product_records, review_records, symbols)

    def add_parents(self, product_records: DataFrame) -> None:
        """Run the first phase of a load: write categories, then products."""
        self.store.create(*STORE_TABLES)
        self.add_categories(product_records)
        self.add_products(shape.validate_products(product_records))

    def add_details(
        self,
        product_records: DataFrame,
        review_records: DataFrame | None,
        symbols: DataFrame,
    ) -> None:
        """Run the second phase: write links, prices, reviews and rejected records as independent, parallel tasks."""
        feeds = [
            records
            for records in (product_records, review_records)
            if records is not None
        ]
        item_ids = union_all(records.select("item_id") for records in feeds)
        with Scratch(self.store.spark) as scratch:
            known_products = shape.AllProductsExcept(
                find_missing_products(self.store, item_ids, scratch)
            )
            reviews = (
                None
                if review_records is None
                else shape.validate_reviews(review_records, known_products)
            )
            write_tasks = [
                lambda: self.add_links(
                    shape.validate_links(product_records, known_products)
                ),
                lambda: self.add_prices(
                    shape.validate_prices(product_records, symbols, known_products)
                ),
                lambda: self.quarantine(
                    shape.validate_visits(product_records, symbols), reviews
                ),
            ]
            if reviews is not None:
                write_tasks.append(lambda: self.add_reviews(reviews))
            run_in_parallel(self.store.spark, *write_tasks)

    def add_categories(self, product_records: DataFrame) -> None:
        """Insert new categories in tier order: main, middle, granular."""
        stored_categories = union_all(
            self.store.read(table).selectExpr(f"'{tier}' AS tier", "category_id")
            for tier, table in CATEGORY_TABLES_BY_TIER.items()
        )
        with Scratch(self.store.spark) as scratch:
            new_categories = scratch.hold(
                shape.build_category_rows(product_records).join(
                    stored_categories, ["tier", "category_id"], "left_anti"
                )
            )
            tier_counts = new_categories.selectExpr(
                *(
                    f"count_if(tier = '{tier}') AS {tier}"
                    for tier in CATEGORY_TABLES_BY_TIER
                )
            ).first()
            for tier, table in CATEGORY_TABLES_BY_TIER.items():
                if tier_counts[tier]:
                    self.store.append(
                        table,
                        table.fit(new_categories.filter(f"tier = '{tier}'")),
                        self.load_id,
                    )

    def add_products(self, records: ValidatedRecords) -> None:
        """Insert new products, using the earliest valid record of each."""
        self.store.insert(
            PRODUCTS,
            shape.deduplicate_products(shape.build_product_rows(records.accepted())),
            self.load_id,
        )

    def add_links(self, records: ValidatedRecords) -> None:
        """Insert new product-category links."""
        links = records.accepted().select("item_id", "category_id").distinct()
        self.store.insert(PRODUCT_CATEGORIES, links, self.load_id)

    def add_prices(self, records: ValidatedRecords) -> None:
        """Append one price per new visit. The duplicate check only scans from the batch's earliest month onward."""
        visit_key = ["source_id", "item_id", "scrape_timestamp"]
        is_recent = (
            F.col("scrape_month")
            >= records.source.select(F.min(month_start("scraped_at"))).scalar()
        )
        self.store.insert_numbered(
            PRICES,
            shape.build_price_rows(records.accepted()),
            self.load_id,
            visit_key,
            among=is_recent,
        )

    def add_reviews(self, records: ValidatedRecords) -> None:
        """Append the reviews that are newer than their product's watermark from other loads.

        With the watermark alone, a redelivered batch could insert an edited review alongside its original version,
        so rows are also deduplicated by ``SITE_REVIEW_KEY`` against reviews scraped since the batch began.
        """
        new_reviews = shape.build_review_rows(
            filter_fresh_reviews(records.accepted(), self.marks(records.source))
        )
        is_recent = (
            F.col("scraped_at") >= records.source.select(F.min("scraped_at")).scalar()
        )
        is_current_load = F.col("load_id") == self.load_id
        self.store.insert_numbered(
            REVIEWS,
            new_reviews,
            self.load_id,
            SITE_REVIEW_KEY,
            among=is_recent | is_current_load,
        )

    def marks(self, items: DataFrame) -> DataFrame:
        """Return the watermarks for the item ids in ``items``, excluding this load's own rows."""
        return self.store.for_lookup(
            PRODUCT_WATERMARKS, self.store.marks.read(items, apart_from=self.load_id)
        )

    def quarantine(
        self,
        products: ValidatedRecords | None = None,
        reviews: ValidatedRecords | None = None,
    ) -> None:
        """Write rejected records to the quarantine table, one row per record and reason."""
        feeds = {self.product_feed: products, self.review_feed: reviews}
        rejected = union_all(
            records.rejected(feed) for feed, records in feeds.items() if records
        )
        self.store.insert(QUARANTINED_RECORDS, rejected.distinct(), self.load_id)

    def report(self) -> DataFrame:
        """Return (table_name, rows_before, rows_added) for the seven tables, computed from the stored rows."""
        dfs_by_table = {table.name: self.store.read(table) for table in PRODUCT_TABLES}
        is_current_load = F.equal_null("load_id", F.lit(self.load_id))
        return count_per_table(
            dfs_by_table, rows_before=~is_current_load, rows_added=is_current_load
        )


class LoadProgress(NamedTuple):
    """Backfill progress: the current month, the number of months left, and whether the current month is complete."""

    month: date
    months_left: int
    finished: bool


def backfill_by_month(
    store: Store, product_records: DataFrame, symbols: DataFrame, name: str = "month"
) -> Iterator[LoadProgress]:
    """Backfill one calendar month at a time, oldest first, yielding progress after products and after prices.

    The work runs lazily as the iterator is consumed, and the caller may stop after any update. Completed months are
    checkpointed in the store; a later call with the same ``name`` skips them and resumes an interrupted month.
    """
    records_with_month = product_records.withColumn(
        "month_start", month_start("scraped_at")
    )
    months = records_with_month.groupBy("month_start").agg(
        F.expr("count(DISTINCT scrape_id) AS records")
    )
    months = months.withColumn("load_id", F.concat_ws("-", F.lit(name), "month_start"))
    with Scratch(store.spark) as scratch:
        months, records_with_month = run_in_parallel(
            store.spark,
            lambda: scratch.hold(
                months.join(store.read(COMPLETED_MONTHS), "load_id", "left_anti")
            ),
            lambda: scratch.hold(records_with_month, partition_by=["month_start"]),
        )
        pending_months = sorted(months.select("month_start", "load_id").collect())
        for months_started, (month, load_id) in enumerate(pending_months, 1):
            in_month, load = F.col("month_start") == month, Load(store, load_id)
            batch = records_with_month.filter(in_month).drop("month_start")
            load.add_parents(batch)
            yield LoadProgress(
                month, len(pending_months) - months_started, finished=False
            )
            load.add_details(batch, None, symbols)
            store.insert(COMPLETED_MONTHS, months.filter(in_month), load_id)
            yield LoadProgress(
                month, len(pending_months) - months_started, finished=True
            )


def build_monthly_report(store: Store) -> DataFrame:
    """Return (month_start, records, products_added, prices_added) per completed month, computed from the store."""
    added_counts = count_by(
        "load_id",
        products_added=store.written(PRODUCTS),
        prices_added=store.written(PRICES),
    )
    return (
        store.read(COMPLETED_MONTHS)
        .join(added_counts, "load_id", "left")
        .drop("load_id")
        .fillna(0)
    )
