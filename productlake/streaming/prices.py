"""Streaming jobs on scraped prices: maintain the current price per series and emit price change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from productlake.operators.keyed import last_per_key, lookup_join, union_all
from productlake.operators.ordered import OrderedGroups, previous_row
from productlake.operators.prices import (
    IS_VALID_PRICE,
    SERIES_KEY,
    filter_valid_prices,
    get_latest_prices,
)
from productlake.operators.records import ValidatedRecords, with_currency_code
from productlake.session import cached, run_in_parallel
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import PRICES, QUARANTINED_RECORDS, Table
from productlake.streaming.batches import (
    log_and_deduplicate,
    keep_all,
    retain_latest_versions,
    seed_table_once,
    start_job,
)

_SERIES_COLUMNS = dict(item_id="string", currency_type="string")
_SINGLE_OBSERVATION_EXPRS = ("price AS lowest_price", "1L AS observations")
_OBSERVATION_COLUMNS = dict(
    scrape_id="bigint",
    scraped_at="timestamp_ntz",
    **_SERIES_COLUMNS,
    price="double",
    day="date",
)

# Input logs, one per job. Duplicates of a record share the same day, so deduplication only scans that day.
PRICE_LOG = Table(
    "price_log", _OBSERVATION_COLUMNS, key=("day", "scrape_id"), bucket_by=("day",)
)
PRICE_CHANGE_LOG = Table(
    "price_change_log",
    _OBSERVATION_COLUMNS,
    key=("day", "scrape_id"),
    bucket_by=("day",),
)

# Both tables are versioned: the current row for a series is the one with the highest batch_no.
CURRENT_PRICES = Table(
    "current_prices",
    dict(
        _SERIES_COLUMNS,
        price="double",
        observed_at="timestamp_ntz",
        scrape_id="bigint",
        lowest_price="double",
        observations="bigint",
        batch_no="bigint",
    ),
    key=("batch_no", *SERIES_KEY),
    bucket_by=("item_id",),
)
LAST_PRICES = Table(
    "last_prices",
    dict(
        _SERIES_COLUMNS,
        price="double",
        scraped_at="timestamp_ntz",
        scrape_id="bigint",
        batch_no="bigint",
    ),
    key=("batch_no", *SERIES_KEY),
    bucket_by=("item_id",),
)

PRICE_CHANGES = Table(
    "price_changes",
    dict(scrape_id="bigint", **_SERIES_COLUMNS, old_price="double", new_price="double"),
    key=("scrape_id",),
    bucket_by=("scrape_id",),
)


def _extract_price_observations(
    records: DataFrame, currency_symbols: DataFrame
) -> DataFrame:
    prices_df = with_currency_code(
        records.filter(f"item_id IS NOT NULL AND {IS_VALID_PRICE}"), currency_symbols
    )
    observations_df = prices_df.filter("currency_type IS NOT NULL").withColumn(
        "day", F.col("scraped_at").cast("date")
    )
    return observations_df.select(*_OBSERVATION_COLUMNS)


def start_current_prices(
    records: DataFrame,
    store: Store,
    currency_symbols: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest and lowest price per series, seeded from stored history. Records may arrive out of order.

    Each record is logged once, and each micro-batch merges only its new records into the affected series.
    On timestamp ties, a streamed record takes precedence over a stored price, and a higher ID over a lower one.
    """

    def summarize_price_history() -> DataFrame:
        history_df = filter_valid_prices(store.read(PRICES)).withColumnRenamed(
            "scrape_timestamp", "observed_at"
        )
        return _merge_price_summaries(
            history_df.selectExpr("*", *_SINGLE_OBSERVATION_EXPRS), "price_id"
        )

    def write_batch(batch_df: DataFrame, load_id: str, batch_no: int) -> None:
        with cached(batch_df):
            new_df = log_and_deduplicate(store, PRICE_LOG, batch_df, load_id)
            new_df = new_df.selectExpr(
                "*", "scraped_at AS observed_at", *_SINGLE_OBSERVATION_EXPRS
            )
            changed_keys = new_df.select(*SERIES_KEY).distinct()
            state_df = _read_versions_before_batch(
                store, CURRENT_PRICES, batch_no, changed_keys
            ).join(changed_keys, SERIES_KEY, "left_semi")
            merged_df = _merge_price_summaries(
                union_all([state_df, new_df]), "scrape_id"
            )
            store.insert(
                CURRENT_PRICES,
                merged_df.selectExpr("*", f"{batch_no}L AS batch_no"),
                load_id,
            )

    seed_table_once(store, CURRENT_PRICES, summarize_price_history)
    retention_policies = {
        PRICE_LOG: keep_all,
        CURRENT_PRICES: retain_latest_versions(SERIES_KEY),
    }
    return start_job(
        _extract_price_observations(records, currency_symbols),
        store,
        "current_prices",
        write_batch,
        retention_policies,
        trigger_interval,
    )


def _merge_price_summaries(summaries: DataFrame, tiebreak_col: str) -> DataFrame:
    order_expr = f"struct(observed_at, {tiebreak_col})"
    return summaries.groupBy(*SERIES_KEY).agg(
        F.expr(f"max_by(price, {order_expr}) AS price"),
        F.expr(f"max_by({tiebreak_col}, {order_expr}) AS {tiebreak_col}"),
        F.expr("max(observed_at) AS observed_at"),
        F.expr("min(lowest_price) AS lowest_price"),
        F.expr("sum(observations) AS observations"),
    )


def _read_versions_before_batch(
    store: Store, table: Table, batch_no: int, keys_df: DataFrame
) -> DataFrame:
    """Return the latest row per series before ``batch_no``, covering at least the series in ``keys_df``."""
    versions_df = store.read(table, keys_df.select(*SERIES_KEY)).filter(
        f"batch_no < {batch_no}"
    )
    return last_per_key(versions_df.drop("load_id"), SERIES_KEY, ["batch_no"])


def current_prices(store: Store) -> DataFrame:
    """Return the current price, its observation time, the lowest price and the observation count per series."""
    return last_per_key(store.read(CURRENT_PRICES), SERIES_KEY, ["batch_no"]).drop(
        "scrape_id", "batch_no", "load_id"
    )


def start_price_changes(
    records: DataFrame,
    store: Store,
    currency_symbols: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an event whenever a price differs from the previous one. Expects records in event-time order.

    Each series is seeded with its latest stored price. Duplicate records are ignored. A record that arrives
    after a newer one in its series emits no event and is quarantined as ``out_of_order``.
    """
    seed_table_once(store, LAST_PRICES, lambda: get_latest_prices(store.read(PRICES)))
    order_cols = ["scraped_at", "scrape_id"]

    def write_batch(batch_df: DataFrame, load_id: str, batch_no: int) -> None:
        with cached(batch_df), Scratch(store.spark) as scratch:
            new_df = log_and_deduplicate(
                store, PRICE_CHANGE_LOG, batch_df, load_id
            ).drop("day", "load_id")
            state_df = _read_versions_before_batch(
                store, LAST_PRICES, batch_no, batch_df
            )
            state_df = state_df.selectExpr(
                *SERIES_KEY,
                "price AS known_price",
                "struct(scraped_at, scrape_id) AS known_at",
            )
            rejection_rules = {
                "out_of_order": "struct(scraped_at, scrape_id) <= known_at"
            }
            validated = ValidatedRecords(
                new_df,
                scratch.hold(lookup_join(new_df, state_df, SERIES_KEY)),
                rejection_rules,
                "scrape_id",
            )
            observations_df = validated.accepted()
            events_df = (
                OrderedGroups(observations_df, SERIES_KEY, order_cols)
                .running(
                    observations_df,
                    before={"previous": previous_row(*order_cols, "price")},
                )
                .selectExpr(
                    "scrape_id",
                    *SERIES_KEY,
                    "coalesce(previous.price, known_price) AS old_price",
                    "price AS new_price",
                )
                .filter("old_price <> new_price")
            )
            latest_df = last_per_key(
                observations_df.selectExpr(
                    *SERIES_KEY, *order_cols, "price", f"{batch_no}L AS batch_no"
                ),
                SERIES_KEY,
                order_cols,
            )
            run_in_parallel(
                store.spark,
                lambda: store.insert(PRICE_CHANGES, events_df, load_id),
                lambda: store.insert(LAST_PRICES, latest_df, load_id),
                lambda: store.insert(
                    QUARANTINED_RECORDS, validated.rejected("price_changes"), load_id
                ),
            )

    retention_policies = dict.fromkeys(
        [PRICE_CHANGE_LOG, PRICE_CHANGES, QUARANTINED_RECORDS], keep_all
    )
    retention_policies[LAST_PRICES] = retain_latest_versions(SERIES_KEY)
    return start_job(
        _extract_price_observations(records, currency_symbols),
        store,
        "price_changes",
        write_batch,
        retention_policies,
        trigger_interval,
    )
