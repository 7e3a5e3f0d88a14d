"""The store: a directory of Parquet tables with idempotent writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.operators.keyed import likely_matches, union_all, with_surrogate_key
from productlake.sources import files
from productlake.sources.feeds import Dataset
from productlake.sources.folders import TableFolder, Transform, unchanged
from productlake.sources.id_ranges import IdRangeAllocator
from productlake.sources.marks import WatermarkTracker
from productlake.sources.namespace import create_namespace, register_table
from productlake.sources.probes import KeyProbe
from productlake.sources.tables import REVIEWS, STORE_TABLES, Table

LARGE_TABLE_BYTES = 4 * 2**30
SMALL_TABLE_BYTES = 2**20
SMALL_BATCH_KEYS = 1_000_000
MAX_EXTRA_FILES = 2

WriteObserver = Callable[[Table, DataFrame], DataFrame]


class StagedCompaction(NamedTuple):
    """Compaction output that is written but not yet published, with the old folder's file count at read time."""

    old: TableFolder
    old_files: int
    new: TableFolder


class Store:
    """Parquet tables under ``root``, one folder each. Each table supports a single writer at a time.

    Rows are inserted only if their key is absent, so retrying a failed write completes it without creating
    duplicates. Files are never modified or deleted: a DataFrame from ``read`` is a snapshot of the files
    that existed at that moment, and a task that is recomputed later still sees the same rows.

    With ``base``, the store starts as a working copy of an export. The exported files are read in place
    and never modified. With ``namespace``, the tables are also registered in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Dataset | None = None,
        namespace: str | None = None,
    ):
        if base and namespace:
            raise ValueError(
                "The catalog would not show the rows of a base; import the export instead."
            )
        if namespace and not namespace.isidentifier():
            raise ValueError(f"{namespace!r} is not a valid namespace name.")
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.base = base
        self.namespace = namespace
        self.marks = WatermarkTracker(self)
        self._watcher: WriteObserver = lambda _, rows: rows
        self._created: set[Table] = set()
        self._large: set[Table] = set()
        self._exported: dict[Table, DataFrame | None] = {}

    @classmethod
    def working_copy(cls, data: Dataset, root: str | None = None) -> "Store":
        """Create a store on top of the export in ``data``. ``root`` defaults to a new shared directory."""
        return cls(
            data.spark, root or files.make_unique_path(data.spark, "store"), base=data
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def catalog_name(self, table: Table) -> str:
        """Return the table's qualified name in the Spark catalog."""
        return f"{self.namespace}.{table.name}"

    def create(self, *tables: Table) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        if self.namespace and not self._created:
            create_namespace(self.spark, self.namespace, self.root)
        for table in tables:
            if table not in self._created:
                files.make_folder(self.spark, self.path(table.name))
                self._announce(TableFolder.current(self.spark, self.root, table))
                self._created.add(table)

    def folder(self, table: Table) -> TableFolder:
        """Return the table's current folder, creating the table if necessary."""
        self.create(table)
        return TableFolder.current(self.spark, self.root, table)

    def read(self, table: Table, needed: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table. With ``needed``, rows that match none of its keys may be pruned.

        For a bucketed table, only the matching buckets are read, and a small key set also prunes row groups.
        To avoid shuffling all keys of a large table, up to ``SMALL_BATCH_KEYS`` keys are broadcast in a semi join.
        """
        folder = self.folder(table)
        probe = self._probe(folder, needed)
        rows = folder.read(self._base_rows(folder), probe)
        skip_semi_join = needed is None or probe is not None and probe.is_pushed
        if (
            not skip_semi_join
            and self._is_large(table)
            and needed.distinct().count() <= SMALL_BATCH_KEYS
        ):
            return rows.join(
                F.broadcast(needed.distinct()), needed.columns, "left_semi"
            ).select(*rows.columns)
        return rows

    def sifted(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, plus a few false positives, for any table size or key count.

        Other rows are dropped at the scan, so a later join's shuffle scales with the keys rather than the table.
        """
        folder = self.folder(table)
        return folder.read(
            self._base_rows(folder),
            self._probe(folder, keys),
            partial(likely_matches, keys=keys),
        )

    def snapshot(self, table: Table) -> DataFrame:
        """Read the table like ``read``, but without creating anything, even if its folder is missing."""
        folder = TableFolder.current(self.spark, self.root, table)
        base_rows = self._base_rows(folder)
        if files.exists(self.spark, folder.path):
            return folder.read(base_rows)
        return (
            self.spark.read.schema(table.schema).parquet()
            if base_rows is None
            else base_rows
        )

    def size(self, table: Table) -> int:
        """Return the total size of the table's files in bytes."""
        folder = self.folder(table)
        base_bytes = 0 if self._base_rows(folder) is None else self.base.size_of(table)
        return base_bytes + sum(layer.size() for layer in folder.layers)

    def is_large(self, table: Table) -> bool:
        """Return whether the table is bucketed or large enough to be worth pruning before a join."""
        return self._is_worth_probing(self.folder(table))

    def written(self, table: Table, needed: DataFrame | None = None) -> DataFrame:
        """Return the rows written to this store, excluding those from the base export."""
        folder = self.folder(table)
        return folder.read(probe=self._probe(folder, needed)).filter(
            "load_id IS NOT NULL"
        )

    def added_by(
        self, table: Table, load_id: str, needed: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows written by the given load."""
        return self.written(table, needed).filter(F.col("load_id") == load_id)

    def apart_from(
        self, table: Table, load_id: str, needed: DataFrame | None = None
    ) -> DataFrame:
        """Read the table without the given load's rows, so that load sees the same state on every retry."""
        return self.read(table, needed).filter(~F.equal_null("load_id", F.lit(load_id)))

    def for_lookup(self, table: Table, rows: DataFrame) -> DataFrame:
        """Prepare rows as the right side of a left or anti join, hinting a sort-merge join unless the table is small.

        Spark estimates a key column's size from its share of the compressed files. Without the hint, it would collect
        all keys of a table many times the broadcast threshold to the driver, for every join of every batch.
        """
        return rows if self.size(table) <= SMALL_TABLE_BYTES else rows.hint("merge")

    def insert(
        self, table: Table, rows: DataFrame, load_id: str, among: Column | str = "true"
    ) -> None:
        """Append rows whose key is not in the table yet (first write wins). Keys must be unique within ``rows``.

        ``among`` filters the stored rows that are checked for existing keys.
        """
        with self._steady(table, rows.withColumn("load_id", F.lit(load_id))) as batch:
            get_max_id = partial(_highest_id, table, batch)
            with (
                self._ids(table).taken_by_write(get_max_id)
                if table.is_numbered
                else nullcontext()
            ):
                existing = self.for_lookup(
                    table,
                    self.read(table, needed=batch.select(*table.key)).filter(among),
                )
                self.append(
                    table, batch.join(existing, list(table.key), "left_anti"), load_id
                )

    def insert_numbered(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str,
        identity: Sequence[str],
        among: Column | str = "true",
    ) -> None:
        """Append rows with new surrogate ids above all stored ids, skipping existing natural keys (``identity``).

        ``among`` filters the stored rows that are checked. ``identity`` must be unique within ``rows``. An id range
        is reserved for the whole batch before the first write, so a retry assigns every row the same id.
        """
        with files.Scratch(self.spark) as scratch:
            if (
                batch := self.numbered(table, rows, load_id, identity, scratch)
            ) is not None:
                existing = (
                    self.read(table, needed=batch.select(*identity))
                    .filter(among)
                    .select(*identity)
                    .distinct()
                )
                self.append(
                    table,
                    batch.join(
                        self.for_lookup(table, existing), list(identity), "left_anti"
                    ),
                    load_id,
                )

    def numbered(
        self,
        table: Table,
        rows: DataFrame,
        load_id: str,
        identity: Sequence[str],
        scratch: files.Scratch,
        ordered_within: Sequence[str] = (),
    ) -> DataFrame | None:
        """Return the rows with reserved surrogate ids that are stable across retries, or ``None`` for empty input."""
        (id_column,) = table.key
        batch = scratch.hold(
            with_surrogate_key(rows, id_column, identity, F.lit(0), ordered_within)
        )
        id_count, checksum = batch.agg(
            F.max(id_column), F.bit_xor(F.xxhash64(*identity))
        ).first()
        if not id_count:
            return None
        id_offset = self._ids(table).reserve(
            f"{load_id}/{id_count}/{checksum}", id_count
        )
        return batch.withColumn(id_column, F.col(id_column) + id_offset)

    def append(self, table: Table, rows: DataFrame, load_id: str) -> None:
        """Append rows without checking for existing keys. The caller must ensure that they are new."""
        folder = self.folder(table)
        rows = table.conform(rows.withColumn("load_id", F.lit(load_id)))
        write = partial(folder.append, rows, partial(self._watcher, table))
        if table is REVIEWS:
            self.marks.follow_append(rows, load_id, write)
        else:
            write()
        self._announce(folder)

    @contextmanager
    def watched(self, observer: WriteObserver) -> Iterator[None]:
        """Pass all rows appended within this context through ``observer`` just before they are written."""
        previous_observer, self._watcher = self._watcher, observer
        try:
            yield
        finally:
            self._watcher = previous_observer

    def append_divided(
        self,
        rows: DataFrame,
        passes: str,
        valid_table: Table,
        invalid_table: Table,
        load_id: str,
    ) -> None:
        """Route large rows to one of two tables by the ``passes`` predicate, computing and writing most only once.

        A single partitioned write splits the rows without a shuffle. Files of valid rows are moved into their table
        as is, and only the invalid rows are read again.
        """
        folder = self.folder(valid_table)
        derived_columns = {
            name: F.expr(expression) for name, expression in valid_table.derived.items()
        }
        added_columns = {
            **derived_columns,
            "load_id": F.lit(load_id),
            "passes": F.expr(f"({passes}) IS TRUE"),
        }
        rows = folder.placed(rows.withColumns(added_columns))
        # Invalid rows keep their partition values in data columns, as partition paths cannot distinguish '' from null.
        backup_columns = {
            f"_{name}": F.expr(f"IF(passes, NULL, {name})")
            for name in folder.partition_by
        }
        rows = rows.withColumns(
            backup_columns
            | {
                name: F.expr(f"IF(passes, {name}, NULL)")
                for name in folder.partition_by
            }
        )
        with files.Scratch(self.spark, within=self.root) as scratch:
            staging_path = scratch.new_path()
            rows.write.parquet(
                staging_path, partitionBy=["passes", *folder.partition_by]
            )
            if files.exists(self.spark, invalid_path := f"{staging_path}/passes=false"):
                invalid_rows = self.spark.read.schema(
                    rows.drop("passes").schema
                ).parquet(invalid_path)
                restored_rows = invalid_rows.withColumns(
                    {name: F.col(f"_{name}") for name in folder.partition_by}
                )
                self.append(invalid_table, restored_rows, load_id)
            files.move_content(self.spark, f"{staging_path}/passes=true", folder.path)
        self._announce(folder)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace stored rows by key for all later reads. ``rows`` must be complete, including ``load_id``."""
        self._amend(table, rows, is_removed=False)

    def remove(self, table: Table, rows: DataFrame) -> None:
        """Soft-delete rows, identified by their key and bucket columns. Deleted keys must not be reused."""
        self._amend(
            table,
            rows.select(*dict.fromkeys([*table.key, *table.bucket_by])),
            is_removed=True,
        )

    def rewrite(self, table: Table, rows: DataFrame, size: int) -> None:
        """Atomically overwrite the table with ``rows``, whose estimated size is ``size`` bytes."""
        new_folder = self.folder(table).write_successor(table.conform(rows), size)
        self._publish(new_folder)

    def once(self, step: str, action: Callable[[], object]) -> bool:
        """Run ``action`` unless the named step has already completed, and return whether it ran."""
        if should_run := not files.exists(
            self.spark, marker_path := self.path(f"progress/{step}")
        ):
            action()
            files.make_folder(self.spark, marker_path)
        return should_run

    def set_aside(self, table: Table) -> None:
        """Start a new layer on a non-empty, single-layer table so that merging later rows skips its existing files."""
        folder = self.folder(table)
        if folder.below is None and folder.count_files():
            self._publish(folder.new_layer())

    def is_crowded(self, table: Table) -> bool:
        """Return whether more than ``MAX_EXTRA_FILES`` files have been added to the table's top layer."""
        folder = self.folder(table)
        return folder.count_files() > folder.first_files + MAX_EXTRA_FILES

    def merge_recent(self, table: Table, transform: Transform = unchanged) -> None:
        """Compact the table's top layer together with older layers of similar size, then start a new layer.

        ``transform`` sees only the merged layers, so it may only drop rows that are redundant regardless of the others.
        """
        old_folder = self.folder(table)
        old_folder.retire_markers()
        self.finish_compaction(
            StagedCompaction(
                old_folder, old_folder.count_files(), old_folder.write_merger(transform)
            )
        )
        self._publish(self.folder(table).new_layer())

    def compact(self, table: Table, transform: Transform = unchanged) -> None:
        """Compact the table into a single layer, applying its updates and deletes and bucketing it if it is large."""
        # Only resume without a transform: a restart cannot tell which transform produced the staged files.
        compaction = (
            self.prepare_compaction(table)
            if transform is unchanged
            else self.begin_compaction(table, transform)
        )
        self.finish_compaction(compaction)

    def prepare_compaction(self, table: Table) -> StagedCompaction | None:
        """Stage a compaction and mark its files as complete, or resume one that was interrupted after that point.

        Staged files are reused only if the table still consists of exactly the files they were built from.
        """
        old_folder = self.folder(table)
        old_file_count = old_folder.count_files()
        input_files = old_folder.read(self._base_rows(old_folder)).inputFiles()
        if new_folder := old_folder.noted_successor(input_files):
            return StagedCompaction(old_folder, old_file_count, new_folder)
        if compaction := self.begin_compaction(table):
            old_folder.note_successor(compaction.new, input_files)
        return compaction

    def begin_compaction(
        self, table: Table, transform: Transform = unchanged
    ) -> StagedCompaction | None:
        """Stage a rewrite of the table with ``transform`` applied, or return ``None`` if it is already compacted."""
        old_folder = self.folder(table)
        if (
            old_file_count := old_folder.count_files()
        ) == old_folder.first_files and old_folder.below is None:
            return None
        return StagedCompaction(
            old_folder,
            old_file_count,
            old_folder.write_successor(
                transform(old_folder.read(self._base_rows(old_folder))),
                self.size(table),
            ),
        )

    def finish_compaction(self, compaction: StagedCompaction | None) -> None:
        """Atomically switch later readers to the compacted files, making the old files obsolete."""
        if compaction:
            old_folder, old_file_count, new_folder = compaction
            if (
                self.folder(old_folder.table) != old_folder
                or old_folder.count_files() != old_file_count
            ):
                raise RuntimeError(
                    f"{old_folder.table.name} was written to during its compaction; compact it again."
                )
            self._publish(new_folder)

    def released(self, table: Table) -> list[str]:
        """List the table's folders that new readers no longer use. They can be deleted once no job is running."""
        active_paths = {
            path
            for layer in self.folder(table).layers
            for path in (layer.path, layer.amendments_path)
        }
        paths = [
            self.path(name)
            for name in files.list_folder(self.spark, self.root)
            if name.split(".")[0] == table.name
        ]
        return [
            path
            for path in sorted(set(paths) - active_paths)
            if files.count_files(self.spark, path)
        ]

    def _amend(self, table: Table, rows: DataFrame, is_removed: bool) -> None:
        with files.Scratch(self.spark) as scratch:
            if (changes := scratch.hold(table.conform(rows))).isEmpty():
                return
            if is_removed and table.is_numbered:
                # Never reuse a deleted id: its tombstone would hide the new row.
                self._ids(table).skip_to(_highest_id(table, changes))
            folder = self.folder(table)
            write = partial(folder.amend, changes, is_removed)
            if table is REVIEWS:
                self.marks.follow_amendment(changes, write)
            else:
                write()
            self._announce(folder)

    def _base_rows(self, folder: TableFolder) -> DataFrame | None:
        """Return the base export's rows, or ``None`` if there is no export or it has been compacted into the store."""
        table = folder.table
        if table not in self._exported:
            exported_rows = self.base.export_of(table) if self.base else None
            self._exported[table] = (
                None if exported_rows is None else table.conform(exported_rows)
            )
        return self._exported[table] if folder.on_base else None

    def _probe(self, folder: TableFolder, needed: DataFrame | None) -> KeyProbe | None:
        bucket_key = folder.table.bucket_by
        can_probe = (
            needed is not None and bucket_key and set(bucket_key) <= set(needed.columns)
        )
        return (
            KeyProbe(needed, bucket_key)
            if can_probe and self._is_worth_probing(folder)
            else None
        )

    def _is_worth_probing(self, folder: TableFolder) -> bool:
        return any(layer.buckets > 1 for layer in folder.layers) or self._is_large(
            folder.table
        )

    def _is_large(self, table: Table) -> bool:
        if table not in self._large and self.size(table) > LARGE_TABLE_BYTES:
            self._large.add(table)
        return table in self._large

    def _ids(self, table: Table) -> IdRangeAllocator:
        reservations_path = self.path(f"_ids/{table.name}")
        return IdRangeAllocator(
            self.spark,
            reservations_path,
            lambda: _highest_id(table, self._ids_in_use(table)),
        )

    def _ids_in_use(self, table: Table) -> DataFrame:
        """Return the table's ids and all foreign keys to it, so new ids never match orphaned rows in an export."""
        foreign_keys = [
            (child, name)
            for child in STORE_TABLES
            for name, parent in child.parents.items()
            if parent is table
        ]
        id_columns = [(table, table.key[0]), *foreign_keys]
        return union_all(
            self.read(source_table).selectExpr(f"{name} AS {table.key[0]}")
            for source_table, name in id_columns
        )

    @contextmanager
    def _steady(self, table: Table, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize rows bound for a large table, since they are also scanned for their keys."""
        if self.is_large(table):
            with files.Scratch(self.spark) as scratch:
                yield scratch.hold(rows)
        else:
            yield rows

    def _publish(self, folder: TableFolder) -> None:
        folder.publish()
        self._announce(folder)

    def _announce(self, folder: TableFolder) -> None:
        if self.namespace:
            register_table(folder, self.catalog_name(folder.table))


def _highest_id(table: Table, rows: DataFrame) -> int:
    return rows.selectExpr(f"coalesce(max({table.key[0]}), 0)").first()[0]
