"""Readers for the crawler's feeds and store exports, all with explicit schemas."""

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from productlake.operators.keyed import union_all
from productlake.sources import files, tables
from productlake.sources.folders import TableFolder
from productlake.sources.tables import Table, to_ddl

ColumnTypes = Mapping[str, str]

SHOP_PAGE_COLUMNS = tables.FETCH_COLUMNS

CRAWL_RUN_COLUMNS = dict(
    run_id="bigint",
    run_kind="string",
    start_url="string",
    max_products="int",
    review_limit="int",
    sort_newest="boolean",
    with_reviews="boolean",
    started_at="timestamp_ntz",
)

SCRAPED_PRODUCT_COLUMNS = dict(
    scrape_id="bigint",
    scraped_at="timestamp_ntz",
    item_id="string",
    item_name="string",
    item_url="string",
    category_path="array<struct<id:string,name:string,url:string>>",
    description="string",
    brand="string",
    rating="string",
    customer_reviews_count="string",
    customer_answer_count="string",
    price="double",
    currency_symbol="string",
    discount="string",
)

SCRAPED_REVIEW_COLUMNS = dict(
    record_id="bigint",
    scrape_id="bigint",
    scraped_at="timestamp_ntz",
    item_id="string",
    page_no="int",
    user_id="bigint",
    user_name="string",
    review_title="string",
    review_rating="string",
    review_attributes="string",
    review_text="string",
    post_timestamp="timestamp_ntz",
)

LANGUAGE_REPLY_COLUMNS = dict(
    reply_id="bigint",
    batch_id="bigint",
    review_id="bigint",
    received_at="timestamp_ntz",
    body="string",
)

CURRENCY_SYMBOL_COLUMNS = dict(symbol="string", currency_type="string")

LABELLED_TEXT_COLUMNS = dict(text="string", lang="string")

_STORE_TABLES_BY_NAME = {table.name: table for table in tables.STORE_TABLES}


class MissingColumnsError(ValueError):
    """Raised when input files are missing columns required by the feed's schema."""


def read_checked(spark: SparkSession, path: str, columns: ColumnTypes) -> DataFrame:
    """Read Parquet files, failing on missing columns that Spark would otherwise fill with nulls."""
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{path} lacks the column(s) {', '.join(missing_columns)}; expected {to_ddl(columns)}."
        )
    return spark.read.schema(to_ddl(columns)).parquet(path)


def read_pages(
    spark: SparkSession, path: str, key: Column | str = "fetch_id"
) -> DataFrame:
    """Read and validate fetched pages from Parquet, repartitioning small inputs by ``key`` for parsing."""
    return repartition_small_scan(read_checked(spark, path, SHOP_PAGE_COLUMNS), key)


def read_stream(
    spark: SparkSession,
    path: str,
    columns: ColumnTypes,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, including its subdirectories.

    A micro-batch is limited by file count or by bytes, but always includes at least one file. Each one lists the
    whole source directory. To keep listing fast, set ``archive`` to a directory outside it on the same file system:
    once a batch is committed and the next starts, Spark moves its files there, preserving their full path. With
    archiving enabled, only one job may read the source directory.
    """
    if files_per_batch and bytes_per_batch:
        raise ValueError("Bound a batch either by files or by bytes.")
    if archive and f"{files.qualify_path(spark, archive)}/".startswith(
        f"{files.qualify_path(spark, path)}/"
    ):
        raise ValueError(
            "Files in an archive below the watched folder would arrive again."
        )
    options = dict(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxBytesPerTrigger=bytes_per_batch,
        cleanSource=archive and "archive",
        sourceArchiveDir=archive,
    )
    reader = spark.readStream.schema(to_ddl(columns))
    return reader.options(
        **{name: value for name, value in options.items() if value}
    ).parquet(path)


def repartition_small_scan(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses all cores.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _exported(table: Table) -> ColumnTypes:
    internal_columns = {"source_id", "scraped_at", *table.derived}
    return {
        name: sql_type
        for name, sql_type in table.columns.items()
        if name not in internal_columns
    }


def _cached_table_property(name: str, columns: ColumnTypes) -> cached_property:
    return cached_property(lambda dataset: dataset.read(name, columns))


class Dataset:
    """A directory containing the feeds and a store export, with each table at ``<name>.parquet``.

    A store's root directory is also accepted, for jobs that do not need the feeds.
    """

    crawl_runs = _cached_table_property("crawl_runs", CRAWL_RUN_COLUMNS)
    shop_pages = _cached_table_property("shop_pages", SHOP_PAGE_COLUMNS)
    scraped_products = _cached_table_property(
        "scraped_products", SCRAPED_PRODUCT_COLUMNS
    )
    scraped_reviews = _cached_table_property("scraped_reviews", SCRAPED_REVIEW_COLUMNS)
    language_replies = _cached_table_property(
        "language_replies", LANGUAGE_REPLY_COLUMNS
    )
    currency_symbols = _cached_table_property(
        "currency_symbols", CURRENCY_SYMBOL_COLUMNS
    )
    products = _cached_table_property("products", _exported(tables.PRODUCTS))
    product_categories = _cached_table_property(
        "product_categories", _exported(tables.PRODUCT_CATEGORIES)
    )
    prices = _cached_table_property("prices", _exported(tables.PRICES))
    reviews = _cached_table_property("reviews", _exported(tables.REVIEWS))
    review_languages = _cached_table_property(
        "review_languages", _exported(tables.REVIEW_LANGUAGES)
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._is_store = not {"_generations", *_STORE_TABLES_BY_NAME}.isdisjoint(
            files.list_folder(spark, self.folder)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return (
            f"{self.folder}/{name}"
            if self._is_store
            else f"{self.folder}/{name}.parquet"
        )

    def read(self, name: str, columns: ColumnTypes) -> DataFrame:
        """Read the given columns of the named table."""
        if self._is_store and name in _STORE_TABLES_BY_NAME:
            return (
                TableFolder.current(
                    self.spark, self.folder, _STORE_TABLES_BY_NAME[name]
                )
                .read()
                .selectExpr(*columns)
            )
        return (
            self.spark.read.schema(to_ddl(columns))
            .parquet(self.path(name))
            .selectExpr(*columns)
        )

    @cached_property
    def categories(self) -> DataFrame:
        """Categories of all tiers, read from one table in an export or three tables in a store."""
        if not self._is_store:
            return self.read(
                "categories", dict(tables.MAIN_CATEGORIES.columns, tier="string")
            )
        return union_all(
            self.read(table.name, table.columns).selectExpr("*", f"'{tier}' AS tier")
            for tier, table in tables.CATEGORY_TABLES_BY_TIER.items()
        )

    @cached_property
    def fetches(self) -> DataFrame:
        """``shop_pages``, repartitioned for parsing if it has too few splits."""
        return repartition_small_scan(self.shop_pages, "fetch_id")

    def size_of(self, table: Table) -> int:
        """Return the size in bytes of the files containing a store table's exported rows."""
        if self._is_store:
            return sum(
                layer.size()
                for layer in TableFolder.current(self.spark, self.folder, table).layers
            )
        return files.size_of(
            self.spark,
            self.path(
                "categories"
                if table in tables.CATEGORY_TABLES_BY_TIER.values()
                else table.name
            ),
        )

    def export_of(self, table: Table) -> DataFrame | None:
        """Return a store table's exported rows, or ``None`` if exports do not include the table."""
        for tier, tier_table in tables.CATEGORY_TABLES_BY_TIER.items():
            if table is tier_table:
                return self.categories.filter(f"tier = '{tier}'").drop("tier")
        return getattr(self, table.name) if table in tables.STORE_TABLES else None
