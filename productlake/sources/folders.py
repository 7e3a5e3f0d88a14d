"""Physical table layout: layers, hash buckets, and amendments (merge-on-read updates and deletes).

A table starts as the plain Parquet directory ``<root>/<name>``. Compaction writes all rows to a new directory, called
a generation, and publishes it atomically by creating a single marker, so readers see either the old or the new files.
To avoid rewriting a whole table for a few new rows, a stream adds a layer on top of the existing ones and merges only
the newest layers. A table is therefore the union of a few layers that increase in size from newest to oldest.
"""

import hashlib
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.operators.keyed import last_per_key, union_all
from productlake.sources import files
from productlake.sources.probes import (
    KeyProbe,
    compute_bucket,
    key_lookup_write_options,
)
from productlake.sources.tables import Table

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES_SETTING = "spark.productlake.bucketBytes"
DEFAULT_BUCKET_BYTES = 256 * 2**20
MAX_BUCKETS = 16_384
MERGE_BYTES_SETTING = "spark.productlake.mergeBytes"
DEFAULT_MERGE_BYTES = 16 * 2**30
TIER_RATIO = 2

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


@dataclass(frozen=True)
class TableFolder:
    """One generation of a table, layered on top of ``below`` and, if ``on_base`` is set, a store export.

    ``first_files`` is the generation's file count at the time it was published.
    """

    spark: SparkSession
    root: str
    table: Table
    generation: int = 0
    buckets: int = 1
    first_files: int = 0
    attempt: int = 0
    on_base: bool = True
    below: "TableFolder | None" = None

    @classmethod
    def current(cls, spark: SparkSession, root: str, table: Table) -> "TableFolder":
        """Return the latest published generation."""
        marker_names = files.list_folder(spark, f"{root}/_generations/{table.name}")
        markers = {
            generation: rest
            for generation, *rest in (
                map(int, name.split("-")) for name in marker_names
            )
        }

        def load_generation(generation: int) -> "TableFolder":
            if generation == 0:
                return cls(spark, root, table)
            layer_fields = markers[generation][:3]
            on_base = markers[generation][3:4]
            below = markers[generation][4:]
            return cls(
                spark,
                root,
                table,
                generation,
                *layer_fields,
                any(on_base),
                *map(load_generation, below),
            )

        return load_generation(max(markers, default=0))

    @property
    def layers(self) -> list["TableFolder"]:
        """This layer and all layers below it, newest first."""
        return [self, *self.below.layers] if self.below else [self]

    @property
    def path(self) -> str:
        """The directory of this layer's data files."""
        return f"{self.root}/{self.table.name}" + (
            f".{self.generation}-{self.attempt}" if self.generation else ""
        )

    @property
    def amendments_path(self) -> str:
        """The directory of this layer's updates and deletes, which may target any layer. Absent if there are none."""
        return f"{self.path}.amendments"

    @property
    def partition_by(self) -> list[str]:
        """The partition columns of both data and amendment files."""
        return [BUCKET_COLUMN] if self.buckets > 1 else list(self.table.partition_by)

    @property
    def schema(self) -> str:
        """The DDL schema of the stored rows."""
        return (
            f"{self.table.schema}, {BUCKET_COLUMN} int"
            if self.buckets > 1
            else self.table.schema
        )

    @property
    def amendments_schema(self) -> str:
        """The DDL schema of the amendments. For each key, the highest revision takes precedence."""
        return f"revision bigint, is_removed boolean, {self.schema}"

    def is_amended(self) -> bool:
        """Return whether this layer contains any updates or deletes."""
        return files.exists(self.spark, self.amendments_path)

    def count_files(self) -> int:
        """Return the number of data and amendment files in this layer."""
        return files.count_files(self.spark, self.path) + files.count_files(
            self.spark, self.amendments_path
        )

    def size(self) -> int:
        """Return the size in bytes of this layer's data and amendment files."""
        paths = [self.path, self.amendments_path]
        return sum(
            files.size_of(self.spark, path)
            for path in paths
            if files.exists(self.spark, path)
        )

    def read(
        self,
        base: DataFrame | None = None,
        probe: KeyProbe | None = None,
        prefilter: Transform = unchanged,
    ) -> DataFrame:
        """Read all layers and ``base`` with amendments applied, skipping files that cannot contain the probe's keys.

        ``prefilter`` can drop unneeded rows before the join with the amendments.
        """
        layer_dfs = [
            layer._scan(layer.path, layer.schema, probe) for layer in self.layers
        ]
        rows = prefilter(
            union_all(
                layer_dfs
                if base is None
                else [probe.narrow(base) if probe else base, *layer_dfs]
            )
        )
        if (amendments := _amendments(self.layers, probe)) is None:
            return rows
        return self.spark.sql(
            self.amended_sql("{rows}", "{amendments}"), rows=rows, amendments=amendments
        )

    def amended_sql(self, rows: str, amendments: str) -> str:
        """Build the query that applies ``amendments`` to ``rows``, each given as a table name or subquery."""
        columns = ", ".join(self.table.stored_columns)
        key_columns = ", ".join(self.table.key)
        latest_sql = f"SELECT max_by(struct(*), revision) AS latest FROM {amendments} GROUP BY {key_columns}"
        return (
            f"SELECT {columns} FROM {rows} LEFT ANTI JOIN {amendments} USING ({key_columns}) "
            f"UNION ALL SELECT {columns} FROM (SELECT latest.* FROM ({latest_sql})) WHERE NOT is_removed"
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the bucket column if this layer is bucketed."""
        return (
            rows.withColumn(
                BUCKET_COLUMN, compute_bucket(self.table.bucket_by, self.buckets)
            )
            if self.buckets > 1
            else rows
        )

    def append(self, rows: DataFrame, observe: Transform = unchanged) -> None:
        """Append rows that have the table's stored columns, applying ``observe`` within the write tasks."""
        self._write(rows, self.path, observe)

    def amend(self, rows: DataFrame, is_removed: bool) -> None:
        """Upsert rows by key, or delete them if ``is_removed``. The rows must have the table's stored columns."""
        last_revision = self.generation << 32
        if (existing_amendments := _amendments([self])) is not None:
            last_revision = existing_amendments.selectExpr(
                f"greatest(max(revision), {last_revision}L)"
            ).first()[0]
        amendments = rows.selectExpr(
            "*", f"{last_revision + 1}L AS revision", f"{is_removed} AS is_removed"
        )
        self._write(amendments, self.amendments_path)

    def write_successor(self, rows: DataFrame, size_bytes: int) -> "TableFolder":
        """Write an unpublished generation that replaces all layers with ``rows``, estimated at ``size_bytes``."""
        return self._next(size_bytes, on_base=False, below=None)._filled(rows)

    def note_successor(
        self, successor: "TableFolder", source_files: Sequence[str]
    ) -> None:
        """Record that ``successor`` contains all rows from ``source_files``, so a restart need not rewrite it."""
        marker = f"{successor.buckets}-{successor.first_files}-{successor.attempt}"
        files.make_folder(self.spark, f"{self._successor_notes(source_files)}/{marker}")

    def noted_successor(self, source_files: Sequence[str]) -> "TableFolder | None":
        """Return the successor written from exactly ``source_files``, provided none of its files have been deleted."""
        for marker in files.list_folder(
            self.spark, self._successor_notes(source_files)
        ):
            candidate = TableFolder(
                self.spark,
                self.root,
                self.table,
                self.generation + 1,
                *map(int, marker.split("-")),
            )
            if 0 < candidate.first_files == candidate.count_files():
                return replace(candidate, on_base=False)
        return None

    def write_merger(self, transform: Transform) -> "TableFolder":
        """Write an unpublished generation that merges this layer with the small layers below it.

        A layer is included only if it is at most ``TIER_RATIO`` times the combined size of the layers above it. Each
        rewrite thus grows a row's layer by at least half, so both write amplification and the number of layers stay
        logarithmic. Older layers that would push the merge past ``MERGE_BYTES_SETTING`` are left to a full compaction.
        """
        max_bytes = int(
            self.spark.conf.get(MERGE_BYTES_SETTING, str(DEFAULT_MERGE_BYTES))
        )
        merge_layers, total_bytes = [self], self.size()
        while (older_layer := merge_layers[-1].below) and (
            older_bytes := older_layer.size()
        ) <= min(TIER_RATIO * total_bytes, max_bytes - total_bytes):
            merge_layers, total_bytes = [
                *merge_layers,
                older_layer,
            ], total_bytes + older_bytes
        rows = union_all(
            layer._scan(layer.path, layer.schema) for layer in merge_layers
        )
        return self._next(total_bytes, self.on_base, older_layer)._filled(
            transform(rows), _amendments(merge_layers)
        )

    def new_layer(self) -> "TableFolder":
        """Create an empty generation on top of this one. It is unbucketed, so a small batch adds a single file."""
        layer = self._next(0, self.on_base, self)
        files.make_folder(self.spark, layer.path)
        return layer

    def publish(self) -> None:
        """Make this the table's current generation."""
        fields = [
            self.generation,
            self.buckets,
            self.first_files,
            self.attempt,
            int(self.on_base),
        ]
        marker = "-".join(
            map(str, [*fields, self.below.generation] if self.below else fields)
        )
        files.make_folder(
            self.spark, f"{self.root}/_generations/{self.table.name}/{marker}"
        )

    def retire_markers(self) -> None:
        """Archive the markers of superseded generations so that looking up the current one stays fast."""
        markers_path = f"{self.root}/_generations/{self.table.name}"
        files.make_folder(self.spark, retired_path := f"{markers_path}.retired")
        superseded = set(range(self.generation)) - {
            layer.generation for layer in self.layers
        }
        for name in files.list_folder(self.spark, markers_path):
            if int(name.partition("-")[0]) in superseded:
                files.move(
                    self.spark, f"{markers_path}/{name}", f"{retired_path}/{name}"
                )

    def _successor_notes(self, source_files: Sequence[str]) -> str:
        digest = hashlib.sha256("\n".join(sorted(source_files)).encode()).hexdigest()
        return f"{self.root}/_generations/{self.table.name}.prepared/{self.generation}-{digest}"

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))

    def _next(
        self, size_bytes: int, on_base: bool, below: "TableFolder | None"
    ) -> "TableFolder":
        num_buckets = (
            min(max(ceil(size_bytes / self._bucket_bytes()), 1), MAX_BUCKETS)
            if self.table.bucket_by
            else 1
        )
        attempt = secrets.randbelow(10**9)
        return TableFolder(
            self.spark,
            self.root,
            self.table,
            self.generation + 1,
            num_buckets,
            0,
            attempt,
            on_base,
            below,
        )

    def _filled(
        self, rows: DataFrame, amendments: DataFrame | None = None
    ) -> "TableFolder":
        dfs_by_path = {self.path: rows}
        if amendments is not None:
            dfs_by_path[self.amendments_path] = last_per_key(
                amendments, self.table.key, ["revision"]
            )
        for path, df in dfs_by_path.items():
            self._write(df if self.partition_by else df.hint("rebalance"), path)
        return replace(self, first_files=self.count_files())

    def _scan(self, path: str, schema: str, probe: KeyProbe | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if probe is None:
            return reader.parquet(path).drop(BUCKET_COLUMN)
        if self.buckets == 1:
            return probe.narrow(reader.parquet(path))
        bucket_ids = ",".join(map(str, probe.buckets(self.buckets) or [-1]))
        pattern = f"{path}/{BUCKET_COLUMN}={{{bucket_ids}}}"
        paths = [pattern] if files.glob_exists(self.spark, pattern) else []
        rows = (
            reader.option("basePath", path)
            .parquet(*paths)
            .filter(f"{BUCKET_COLUMN} IN ({bucket_ids})")
        )
        return probe.narrow(rows.drop(BUCKET_COLUMN))

    def _write(
        self, rows: DataFrame, path: str, observe: Transform = unchanged
    ) -> None:
        options: Mapping[str, object] = {}
        if self.partition_by:
            # Rebalance to keep the file count per partition low while still splitting large partitions across tasks.
            rows = self.placed(rows).hint("rebalance", *map(F.col, self.partition_by))
        if self.table.bucket_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.table.bucket_by)
            options = key_lookup_write_options(
                self.table.bucket_by, self._bucket_bytes()
            )
        # Use a unique attempt ID so this write never commits task output left behind by a killed job.
        writer = observe(rows).write.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
        )
        writer.options(**options).parquet(
            path, mode="append", partitionBy=self.partition_by or None
        )


def _amendments(
    layers: Sequence[TableFolder], probe: KeyProbe | None = None
) -> DataFrame | None:
    dfs = [
        layer._scan(layer.amendments_path, layer.amendments_schema, probe)
        for layer in layers
        if layer.is_amended()
    ]
    return union_all(dfs) if dfs else None
