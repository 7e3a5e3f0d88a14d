"""ID range allocation, tracked with empty marker directories so that writes need not scan the table for used IDs."""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from productlake.sources import files


class IdRangeAllocator:
    """Track a table's last allocated ID and the starting offset of each batch's ID range.

    ``get_max_stored_id`` is called only once in a table's lifetime, when no last ID has been recorded yet.
    """

    def __init__(
        self, spark: SparkSession, folder: str, get_max_stored_id: Callable[[], int]
    ):
        self._spark = spark
        self._folder = folder
        self._highest_stored = get_max_stored_id

    def reserve(self, batch_id: str, num_ids: int) -> int:
        """Reserve ``num_ids`` IDs for a batch and return the ID just before the range. Idempotent per ``batch_id``."""
        reservation_path = (
            f"{self._folder}/batches/{hashlib.sha256(batch_id.encode()).hexdigest()}"
        )
        if markers := files.list_folder(self._spark, reservation_path):
            return int(markers[0])
        last_id = self._last()
        self.skip_to(last_id + num_ids)
        files.make_folder(self._spark, f"{reservation_path}/{last_id}")
        return last_id

    def skip_to(self, max_id: int) -> None:
        """Mark all IDs up to and including ``max_id`` as allocated."""
        if max_id > (last_id := self._last()):
            files.move(
                self._spark,
                f"{self._folder}/last/{last_id}",
                f"{self._folder}/last/{max_id}",
            )

    @contextmanager
    def taken_by_write(self, get_max_id: Callable[[], int]) -> Iterator[None]:
        """Mark the IDs written within the context, up to ``get_max_id()``, as allocated.

        If no last ID has been recorded yet, ``get_max_id`` is not called, since ``get_max_stored_id`` will find these
        IDs later. The exception is a failed write, which must record them so that the IDs of its unwritten rows are
        still reserved on retry.
        """
        if files.list_folder(self._spark, f"{self._folder}/last"):
            self.skip_to(get_max_id())
        try:
            yield
        except Exception:
            if not files.list_folder(self._spark, f"{self._folder}/last"):
                self.skip_to(get_max_id())
            raise

    def _last(self) -> int:
        if markers := files.list_folder(self._spark, f"{self._folder}/last"):
            return max(map(int, markers))
        last_id = self._highest_stored()
        files.make_folder(self._spark, f"{self._folder}/last/{last_id}")
        return last_id
