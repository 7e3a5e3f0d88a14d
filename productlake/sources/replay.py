"""Replay a stored feed as a stream to backfill a streaming job's tables from historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from productlake.sources import files
from productlake.sources.feeds import read_stream

DEFAULT_DELIVERIES = 3
SPLIT_QUANTILE_ACCURACY = 100


def epoch_seconds_sql(time_column: str) -> str:
    """Return SQL that converts a TIMESTAMP_NTZ column to epoch seconds, for use as a replay's ``position``."""
    return f"CAST({time_column} - TIMESTAMP_NTZ '1970-01-01' AS bigint)"


class FeedReplay:
    """Splits a feed into deliveries of similar size and moves them into a stream's input directory one at a time.

    Deliveries are ordered by the numeric SQL expression ``position``; rows with equal positions arrive together.
    A replay reopened on the same ``replay_dir`` resumes with the remaining deliveries.
    """

    def __init__(
        self,
        feed: DataFrame,
        position: str,
        replay_dir: str,
        deliveries: int = DEFAULT_DELIVERIES,
    ):
        self._spark = feed.sparkSession
        self._columns = dict(feed.dtypes)
        self._waiting = f"{replay_dir}/waiting"
        self._inbox = f"{replay_dir}/inbox"
        if not files.exists(self._spark, self._waiting):
            self._cut(feed, position, replay_dir, deliveries)
        files.make_folder(self._spark, self._inbox)
        self._left = [
            n
            for n in range(deliveries)
            if files.exists(self._spark, f"{self._waiting}/delivery={n}")
        ]

    def _cut(
        self, feed: DataFrame, position: str, replay_dir: str, deliveries: int
    ) -> None:
        quantiles = ", ".join(str(n / deliveries) for n in range(1, deliveries + 1))
        bounds = (
            feed.selectExpr(
                f"percentile_approx({position}, array({quantiles}), {SPLIT_QUANTILE_ACCURACY})"
            ).first()[0]
            or []
        )
        delivery_sql = " + ".join(
            ["0", *(f"int({position} > {bound})" for bound in bounds[:-1])]
        )
        staging_path = files.make_unique_path(self._spark, "draft", within=replay_dir)
        feed.withColumn("delivery", F.expr(delivery_sql)).write.parquet(
            staging_path, partitionBy="delivery"
        )
        files.move(self._spark, staging_path, self._waiting)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        return read_stream(self._spark, self._inbox, self._columns)

    def deliver(self) -> bool:
        """Move the next delivery, if any, into the input directory and return whether more remain."""
        if self._left:
            delivery_no = self._left.pop(0)
            files.move(
                self._spark,
                f"{self._waiting}/delivery={delivery_no}",
                f"{self._inbox}/{delivery_no}",
            )
        return bool(self._left)


def run_replays(
    start_query: Callable[..., StreamingQuery], *replays: FeedReplay
) -> None:
    """Run a streaming job over all deliveries. ``start_query`` takes one stream per replay and resumes the job.

    The job finishes each delivery before the next one is added, so it never reads a partial delivery.
    """
    has_more = True
    while has_more:
        has_more = any([replay.deliver() for replay in replays])
        start_query(*(replay.stream() for replay in replays)).awaitTermination()
