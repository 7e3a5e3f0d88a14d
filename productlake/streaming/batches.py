"""Shared helpers for streaming jobs: checkpointing and a load id per micro-batch.

Feeds can deliver duplicate or late rows at any time, so no watermark could safely evict Spark's streaming state.
The jobs keep their state in store tables instead, where hot keys can also be split.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from productlake.operators.keyed import last_per_key
from productlake.session import run_in_parallel
from productlake.sources.marks import condensed
from productlake.sources.store import Store
from productlake.sources.tables import Table

# Batch number assigned to a job's seed rows.
SEED_BATCH_NO = -1
TIDY_EVERY = 4

# Takes the number of the batch about to run and a table's recent rows, and returns the rows to retain.
RetentionPolicy = Callable[[int, DataFrame], DataFrame]


def keep_all(_: int, rows: DataFrame) -> DataFrame:
    """Retain all rows."""
    return rows


def keep_marks(_: int, rows: DataFrame) -> DataFrame:
    """Retain only the product watermarks that are still in effect."""
    return condensed(rows)


def retain_latest_versions(
    keys: Sequence[str], order_by: str = "batch_no"
) -> RetentionPolicy:
    """Return a policy that retains each key's latest version from earlier batches and all current-batch rows."""

    def apply_retention(batch_no: int, rows: DataFrame) -> DataFrame:
        is_committed = F.col("batch_no") < batch_no
        return last_per_key(rows.filter(is_committed), keys, [order_by]).unionByName(
            rows.filter(~is_committed)
        )

    return apply_retention


def seed_table_once(store: Store, table: Table, rows: Callable[[], DataFrame]) -> None:
    """Seed a job's table with its initial rows, unless a previous run has already done so."""
    store.once(
        f"{table.name}-seeded",
        lambda: store.insert(
            table, rows().selectExpr("*", f"{SEED_BATCH_NO}L AS batch_no"), "start"
        ),
    )


def start_job(
    stream: DataFrame,
    store: Store,
    job_name: str,
    write_batch: Callable[[DataFrame, str, int], None],
    retention_policies: Mapping[Table, RetentionPolicy],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the named job, calling ``write_batch(rows, load_id, batch_no)`` for each micro-batch.

    The checkpoint is kept under the store root. On restart, Spark retries the unfinished batch with the same
    number, which is safe because store writes are idempotent. The job processes the available data and stops,
    or runs continuously if ``every`` sets a trigger interval (such as ``"1 minute"``).

    ``retention_policies`` has an entry for each table the job writes. Every few batches, the job compacts the files
    it has added and leaves pre-existing files untouched, so compaction cost scales with new data, not table size.
    """
    for table in retention_policies:
        store.set_aside(table)

    def run_batch(rows: DataFrame, batch_no: int) -> None:
        if batch_no % TIDY_EVERY == TIDY_EVERY - 1:
            to_compact = {
                table: partial(policy, batch_no)
                for table, policy in retention_policies.items()
                if store.is_crowded(table)
            }
            run_in_parallel(
                store.spark,
                *(
                    partial(store.merge_recent, table, transform)
                    for table, transform in to_compact.items()
                ),
            )
        write_batch(rows, f"{job_name}-{batch_no}", batch_no)

    return (
        stream.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", store.path(f"progress/{job_name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def log_and_deduplicate(
    store: Store, log_table: Table, rows: DataFrame, load_id: str
) -> DataFrame:
    """Insert rows into ``log_table`` and return those not seen in an earlier batch. ``rows`` is evaluated twice."""
    store.insert(log_table, rows.select(*log_table.columns).distinct(), load_id)
    return store.added_by(log_table, load_id, needed=rows.select(*log_table.bucket_by))


def is_written_by_job(job_name: str) -> Column:
    """Return a predicate matching stored rows written by any batch of the named job."""
    return F.isnotnull("load_id") & F.startswith("load_id", F.lit(f"{job_name}-"))
