"""Store setup and maintenance jobs: import, validation, refresh, recovery and compaction."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.jobs.load import count_per_table
from productlake.operators import records as shape
from productlake.operators.increments import SITE_REVIEW_KEY, marks, find_missed_reviews
from productlake.operators.keyed import (
    last_per_key,
    lookup_join,
    union_all,
    with_exists_flag,
)
from productlake.operators.records import ValidatedRecords
from productlake.operators.reviews import deduplicate_reviews
from productlake.session import run_in_parallel
from productlake.sources.feeds import SCRAPED_REVIEW_COLUMNS, Dataset
from productlake.sources.files import materialize
from productlake.sources.folders import unchanged
from productlake.sources.marks import PRODUCT_WATERMARKS, condensed
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRICES,
    PRODUCTS,
    QUARANTINED_PAGES,
    QUARANTINED_RECORDS,
    REVIEW_LANGUAGES,
    REVIEWS,
    STORE_TABLES,
    Table,
    to_ddl,
)

COMPACTED_TABLES = (
    *STORE_TABLES,
    PRODUCT_WATERMARKS,
    QUARANTINED_PAGES,
    QUARANTINED_RECORDS,
)

VIOLATION_COUNTS = Table(
    "violation_counts",
    dict(feed="string", reason="string", records="bigint"),
    key=("load_id", "feed", "reason"),
)

# Append-only version history: a product's current row is the one with the latest as_of.
CURRENT_PRODUCTS = Table(
    "current_products",
    dict(
        item_id="string",
        item_name="string",
        item_brand="string",
        item_rating="float",
        as_of="timestamp_ntz",
        action="string",
    ),
    key=("item_id", "as_of"),
)
_REFRESHED_COLUMNS = ("item_name", "item_brand", "item_rating")


def import_exported_tables(
    store: Store, export: Dataset, load_id: str = "import"
) -> None:
    """Create the eight store tables if missing and import an export into them, parent tables first.

    Rows with a missing required value or parent row are quarantined, along with their child rows.
    Run this before any other load: an export whose ids collide with existing rows is rejected.
    """
    store.create(*STORE_TABLES, QUARANTINED_RECORDS)
    for table in (PRICES, REVIEWS, REVIEW_LANGUAGES):
        existing = store.apart_from(table, load_id)
        if (
            not existing.isEmpty()
            and not existing.join(
                export.export_of(table), list(table.key), "left_semi"
            ).isEmpty()
        ):
            raise ValueError(
                f"The store's {table.name} already use ids of the export; import it into a new store."
            )

    def import_table(table: Table) -> DataFrame:
        validated = _validate_table_rows(store, table, export.export_of(table))
        store.insert(table, validated.accepted(), load_id)
        return validated.rejected(table.name)

    pending, rejected = list(STORE_TABLES), []
    while pending:
        ready = [
            table
            for table in pending
            if not any(parent in pending for parent in table.parents.values())
        ]
        rejected += run_in_parallel(
            store.spark, *(partial(import_table, table) for table in ready)
        )
        pending = [table for table in pending if table not in ready]
    store.insert(QUARANTINED_RECORDS, union_all(rejected), load_id)


def _validate_table_rows(
    store: Store, table: Table, rows: DataFrame
) -> ValidatedRecords:
    flagged = rows
    rules = {f"no_{column}": f"{column} IS NULL" for column in table.required}
    for column, parent in table.parents.items():
        flagged = with_exists_flag(
            flagged, column, store.read(parent), parent.key[0], f"has_{column}"
        )
        rules[f"{column}_not_in_{parent.name}"] = (
            f"{column} IS NOT NULL AND NOT has_{column}"
        )
    return ValidatedRecords(
        rows, flagged, rules, f"to_json(struct({', '.join(table.key)}))"
    )


def build_import_report(store: Store) -> DataFrame:
    """Return (table_name, imported, rejected) per store table, reading via the catalog if the store has a namespace."""

    def read_table(table: Table) -> DataFrame:
        return (
            store.spark.table(store.catalog_name(table))
            if store.namespace
            else store.read(table)
        )

    imported = count_per_table(
        {table.name: read_table(table) for table in STORE_TABLES}, imported=F.lit(True)
    )
    quarantined = read_table(QUARANTINED_RECORDS).withColumnRenamed(
        "feed", "table_name"
    )
    rejected = quarantined.groupBy("table_name").agg(
        F.expr("count(DISTINCT record_key) AS rejected")
    )
    return imported.join(rejected, "table_name", "left").fillna(0)


def check_records(
    store: Store,
    product_records: DataFrame,
    review_records: DataFrame,
    symbols: DataFrame,
    load_id: str,
) -> DataFrame:
    """Validate a batch without loading it: quarantine and count its violations, and return the new ones."""
    store.insert(
        QUARANTINED_RECORDS,
        shape.find_violations(
            product_records, review_records, symbols, store.read(PRODUCTS)
        ),
        load_id,
    )
    violations = store.added_by(QUARANTINED_RECORDS, load_id)
    store.insert(
        VIOLATION_COUNTS,
        violations.groupBy("feed", "reason").agg(F.expr("count(*) AS records")),
        load_id,
    )
    return violations


def current_products(store: Store) -> DataFrame:
    """Return each product's latest name, brand and rating, with the action of the refresh that wrote them."""
    return last_per_key(
        store.read(CURRENT_PRODUCTS).drop("load_id"), ["item_id"], ["as_of"]
    )


def refresh(store: Store, product_records: DataFrame, load_id: str) -> None:
    """Upsert each product's latest record into the current-products table; ``products`` keeps the first-seen values."""
    values_expr = f"struct({', '.join(_REFRESHED_COLUMNS)})"
    existing = union_all(
        [
            store.read(PRODUCTS).withColumnRenamed("first_seen_at", "as_of"),
            store.read(CURRENT_PRODUCTS),
        ]
    )
    scraped = shape.build_product_rows(
        product_records.filter("item_id IS NOT NULL AND item_name IS NOT NULL")
    )
    versions = union_all(
        [
            existing.selectExpr(
                "item_id", f"struct(as_of, {values_expr} AS shown) AS known"
            ),
            scraped.selectExpr(
                "item_id",
                f"struct(first_seen_at AS as_of, source_id, {values_expr} AS shown) AS scraped",
            ),
        ]
    )
    upsert_condition = "known IS NULL OR scraped.as_of > known.as_of"
    action_expr = "CASE WHEN known IS NULL THEN 'inserted' WHEN shown <=> known.shown THEN 'unchanged' ELSE 'updated' END"
    refreshed = (
        versions.groupBy("item_id")
        .agg(F.expr("max(known) AS known"), F.expr("max(scraped) AS scraped"))
        .selectExpr("*", f"IF({upsert_condition}, scraped.shown, known.shown) AS shown")
        .selectExpr(
            "item_id",
            "shown.*",
            "greatest(known.as_of, scraped.as_of) AS as_of",
            f"{action_expr} AS action",
        )
    )
    store.insert(CURRENT_PRODUCTS, refreshed, load_id)


def recover_reviews(store: Store, review_records: DataFrame, load_id: str) -> DataFrame:
    """Backfill missing reviews posted at or before their product's watermark, and return them with the reason."""
    existing = store.apart_from(REVIEWS, load_id)
    rows = shape.build_review_rows(find_missed_reviews(review_records, existing))
    store.insert_numbered(
        REVIEWS, rows, load_id, SITE_REVIEW_KEY, among=F.col("load_id") == load_id
    )
    return lookup_join(
        store.added_by(REVIEWS, load_id), marks(existing), ["item_id"]
    ).selectExpr(
        *SITE_REVIEW_KEY,
        "source_id AS record_id",
        "post_timestamp",
        "IF(post_timestamp = mark, 'tie', 'older') AS reason",
    )


def reprocess_quarantined_reviews(store: Store, load_id: str) -> DataFrame:
    """Load and return the reviews quarantined only for an unknown product, if that product now exists.

    Newer reviews may have advanced the product's watermark since, so these are deduplicated by site review key instead.
    """
    orphans = store.read(QUARANTINED_RECORDS).filter("reason = 'unknown_item'")
    records = orphans.select(
        F.inline(F.array(F.from_json("record", to_ddl(SCRAPED_REVIEW_COLUMNS))))
    )
    rows = shape.build_review_rows(
        shape.validate_reviews(records, store.read(PRODUCTS)).accepted()
    )
    store.insert_numbered(REVIEWS, rows, load_id, SITE_REVIEW_KEY)
    return store.added_by(REVIEWS, load_id)


def compact_reviews(
    reviews: DataFrame, tags: DataFrame, target: Store, load_id: str = "compaction"
) -> DataFrame:
    """Write one row per site review to ``target``, remapping the first tag among its duplicates to that row.

    The inputs are not modified, so readers can switch over once this has finished. Returns the deduplicated reviews.
    """
    deduplicated = materialize(deduplicate_reviews(reviews, tags))
    remapped_tags = tags.drop("review_id").join(
        deduplicated.select("tag_id", "review_id"), "tag_id"
    )
    target.insert(
        REVIEWS, reviews.join(deduplicated, "review_id", "left_semi"), load_id
    )
    target.insert(REVIEW_LANGUAGES, remapped_tags, load_id)
    return deduplicated


def copy_deduplicated(source: Store, target: Store) -> None:
    """Copy the eight store tables to a new store, compacting small files and deduplicating reviews."""
    load_id = "compaction"
    for table in STORE_TABLES:
        if table not in (REVIEWS, REVIEW_LANGUAGES):
            target.insert(table, source.read(table).hint("rebalance"), load_id)
    compact_reviews(
        source.read(REVIEWS), source.read(REVIEW_LANGUAGES), target, load_id
    )


def compact_tables(
    store: Store, tables: Sequence[Table] = COMPACTED_TABLES
) -> list[str]:
    """Compact the tables that changed since their last compaction, and return the superseded directories.

    Rows keep their ids, values and load ids, so retrying an earlier load is still a no-op. Compaction is atomic
    per table: after an interruption, each table is complete in either its old or its new files.
    """
    transforms = {
        table: condensed if table is PRODUCT_WATERMARKS else unchanged
        for table in tables
    }
    run_in_parallel(
        store.spark,
        *(
            partial(store.compact, table, transform)
            for table, transform in transforms.items()
        ),
    )
    return [directory for table in tables for directory in store.released(table)]


def summarize_product_history(store: Store) -> DataFrame:
    """Return the row count, min and max id, and latest timestamp of each product's prices and reviews."""
    rows = union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "item_id",
            f"{table.key[0]} AS id",
            f"{timestamp_column} AS at",
        )
        for table, timestamp_column in (
            (PRICES, "scrape_timestamp"),
            (REVIEWS, "post_timestamp"),
        )
    )
    agg_exprs = (
        "count(*) AS row_count",
        "min(id) AS lowest_id",
        "max(id) AS highest_id",
        "max(at) AS latest_at",
    )
    return rows.groupBy("table_name", "item_id").agg(*map(F.expr, agg_exprs))
