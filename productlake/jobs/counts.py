"""Load metrics: rows added per table and rows rejected per reason, collected by the tasks that write them."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from productlake.operators.keyed import union_all
from productlake.operators.pages import PAGE_FAULTS
from productlake.operators.records import REJECTION_REASONS
from productlake.sources.store import Store
from productlake.sources.tables import (
    QUARANTINED_PAGES,
    QUARANTINED_RECORDS,
    STORE_TABLES,
    Table,
)

# The reason is '' for accepted rows. A retry can only increase a count, so the maximum is the current value.
LOAD_COUNTS = Table(
    "load_counts",
    dict(table_name="string", reason="string", rows_added="bigint"),
    key=("load_id", "table_name", "reason", "rows_added"),
)
_QUARANTINE_REASONS = {
    QUARANTINED_PAGES: PAGE_FAULTS,
    QUARANTINED_RECORDS: REJECTION_REASONS,
}


class LoadCounter:
    """Counts rows as they are written to the store's data and quarantine tables."""

    def __init__(self):
        self._writes: list[tuple[Table, Observation]] = []

    def watch(self, table: Table, df: DataFrame) -> DataFrame:
        """Attach row count metrics to a DataFrame about to be written. Untracked tables pass through unchanged."""
        if table in _QUARANTINE_REASONS:
            metrics = [
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in _QUARANTINE_REASONS[table]
            ]
        elif table in STORE_TABLES:
            metrics = [F.count("*").alias("")]
        else:
            return df
        self._writes.append((table, observation := Observation()))
        return df.observe(observation, *metrics)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Return the nonzero counts. Call this only after all writes have succeeded."""
        totals = Counter()
        for table, observation in self._writes:
            totals.update(
                {
                    (table.name, reason): row_count
                    for reason, row_count in observation.get.items()
                    if row_count
                }
            )
        schema = pa.schema(
            zip(LOAD_COUNTS.columns, [pa.string(), pa.string(), pa.int64()])
        )
        rows = [
            dict(zip(schema.names, (*key, row_count)))
            for key, row_count in totals.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


@contextmanager
def counted(store: Store, load_id: str) -> Iterator[None]:
    """Record row counts for the writes made inside this block, without scanning any table.

    The metrics of a failed attempt are lost, so a retry recomputes the load's counts from the tables instead.
    """
    is_first_attempt = store.once(f"counting/{load_id}", lambda: None)
    counter = LoadCounter()
    with store.watched(counter.watch):
        yield
    store.insert(
        LOAD_COUNTS,
        (
            counter.counts(store.spark)
            if is_first_attempt
            else recompute_load_counts(store, load_id)
        ),
        load_id,
    )


def recompute_load_counts(store: Store, load_id: str) -> DataFrame:
    """Compute a load's row counts by scanning the tables."""
    added_rows = union_all(
        store.added_by(table, load_id).selectExpr(
            f"'{table.name}' AS table_name",
            "reason" if table in _QUARANTINE_REASONS else "'' AS reason",
        )
        for table in (*STORE_TABLES, *_QUARANTINE_REASONS)
    )
    return added_rows.groupBy("table_name", "reason").agg(
        F.expr("count(*) AS rows_added")
    )


def load_counts(store: Store, load_id: str) -> DataFrame:
    """Return a load's recorded (table_name, reason, rows_added). The reason is null except for quarantine tables."""
    grouped_counts = store.added_by(LOAD_COUNTS, load_id).groupBy(
        "table_name", F.expr("nullif(reason, '') AS reason")
    )
    return grouped_counts.agg(F.expr("max(rows_added) AS rows_added"))
