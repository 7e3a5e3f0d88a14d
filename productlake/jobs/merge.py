"""Merge another crawler's store, whose price, review and tag ids collide with those of the target store."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.operators.keyed import lookup_join, union_all
from productlake.session import run_in_parallel
from productlake.sources.files import Scratch
from productlake.sources.store import Store
from productlake.sources.tables import (
    PRICES,
    PRODUCT_CATEGORIES,
    PRODUCTS,
    REVIEW_LANGUAGES,
    REVIEWS,
    CATEGORY_TABLES_BY_TIER,
    Table,
)

# Source-to-target id mapping for each table with a surrogate key. Matched rows already exist, so they are not copied.
ID_MAPS = {
    table: Table(
        f"merged_{table.key[0]}s",
        dict(old_id="bigint", matched_id="bigint", merged_id="bigint"),
        key=("load_id", "old_id"),
        bucket_by=("old_id",),
    )
    for table in (PRICES, REVIEWS, REVIEW_LANGUAGES)
}

# Per table: the natural key used to match rows, and a predicate selecting the rows eligible for matching.
_MATCH_KEYS = {
    PRICES: (["item_id", "currency_type", "price", "scrape_timestamp"], "true"),
    REVIEWS: (["item_id", "user_id"], "user_id <> 0"),
}


@dataclass(frozen=True)
class StoreMerge:
    """Merge ``source`` into ``target``. Use a distinct ``load_id`` for each source and reuse it on every run.

    The source is read-only and existing target rows are never modified. Ids are mapped before any row is copied, so
    a rerun after a failure or after the source has grown copies only the remaining rows and keeps all ids stable.
    """

    source: Store
    target: Store
    load_id: str

    def run(self) -> None:
        """Insert all rows missing from the target, parent tables first."""
        if self.source.root == self.target.root:
            raise ValueError("A store cannot be merged into itself.")
        for table in (*CATEGORY_TABLES_BY_TIER.values(), PRODUCTS):
            self._add_missing(table)
        run_in_parallel(
            self.target.spark,
            partial(self._add_missing, PRODUCT_CATEGORIES),
            partial(self._add_unmatched, PRICES),
            self._add_reviews_with_tags,
        )

    def ids(self, table: Table) -> DataFrame:
        """Return the (old_id, matched_id, merged_id) mapping for the source's prices, reviews or tags."""
        return self.target.added_by(ID_MAPS[table], self.load_id).drop("load_id")

    def report(self) -> DataFrame:
        """Return each source price and review with its target id and, for reviews, the target row's tag count."""
        tag_counts = (
            self.target.read(REVIEW_LANGUAGES)
            .groupBy(F.col("review_id").alias("merged_id"))
            .count()
        )

        def build_table_report(table: Table) -> DataFrame:
            rows = self.target.read(table).selectExpr(
                f"{table.key[0]} AS merged_id", "item_id"
            )
            if table is REVIEWS:
                rows = rows.join(tag_counts, "merged_id", "left").withColumn(
                    "tag_count", F.expr("coalesce(count, 0)")
                )
            return lookup_join(
                self.ids(table), rows, ["merged_id"], "inner"
            ).withColumn("table_name", F.lit(table.name))

        return union_all(
            [build_table_report(PRICES), build_table_report(REVIEWS)]
        ).selectExpr(
            "table_name",
            "old_id AS source_id",
            "item_id",
            "matched_id",
            "merged_id",
            "tag_count",
        )

    def _add_missing(self, table: Table) -> None:
        self.target.insert(table, self.source.snapshot(table), self.load_id)

    def _add_unmatched(self, table: Table) -> None:
        """Match source rows to the lowest target id with the same natural key, and copy the unmatched rows.

        Rows copied from this source are excluded from matching, so source rows never match each other.
        """
        (id_column,), (natural_key, match_filter) = table.key, _MATCH_KEYS[table]
        target_rows = self.target.apart_from(table, self.load_id).filter(match_filter)
        matches = target_rows.groupBy(*natural_key).agg(
            F.min(id_column).alias("matched_id")
        )
        source_rows = self.source.snapshot(table).withColumnRenamed(id_column, "old_id")
        self._copy(
            table,
            source_rows,
            lookup_join(
                source_rows.select("old_id", *natural_key), matches, natural_key
            ),
        )

    def _add_reviews_with_tags(self) -> None:
        """Merge reviews, then their tags.

        A review already tagged in the target keeps its tags. Any other gets the tags of all source reviews mapped to it.
        """
        self._add_unmatched(REVIEWS)
        review_id_map = self.ids(REVIEWS).selectExpr("old_id AS review_id", "merged_id")
        remapped_tags = lookup_join(
            self.source.snapshot(REVIEW_LANGUAGES),
            review_id_map,
            ["review_id"],
            "inner",
        ).selectExpr(
            "* EXCEPT (tag_id, review_id, merged_id)",
            "tag_id AS old_id",
            "merged_id AS review_id",
        )
        tagged_ids = (
            self.target.apart_from(REVIEW_LANGUAGES, self.load_id)
            .select("review_id")
            .distinct()
        )
        new_tags = lookup_join(remapped_tags, tagged_ids, ["review_id"], "left_anti")
        self._copy(
            REVIEW_LANGUAGES,
            new_tags,
            new_tags.withColumn("matched_id", F.lit(None).cast("bigint")),
            "review_id",
        )

    def _copy(
        self, table: Table, rows: DataFrame, matches: DataFrame, *group_columns: str
    ) -> None:
        """Map each ``old_id`` in ``matches`` to its matched id or a new id, and append the rows that got a new id.

        New ids preserve row order within ``group_columns``. Tags need this because a review's first tag takes precedence.
        """
        (id_column,) = table.key
        with Scratch(self.target.spark) as scratch:
            matches = scratch.hold(
                matches.select("old_id", "matched_id", *group_columns)
            )
            unmatched = matches.filter("matched_id IS NULL")
            assigned = self.target.numbered(
                table, unmatched, self.load_id, ["old_id"], scratch, group_columns
            )
            matched = matches.filter("matched_id IS NOT NULL").withColumn(
                id_column, F.col("matched_id")
            )
            id_map = matched if assigned is None else matched.unionByName(assigned)
            self.target.insert(
                ID_MAPS[table],
                id_map.withColumnRenamed(id_column, "merged_id"),
                self.load_id,
            )
        new_ids = (
            self.ids(table)
            .filter("matched_id IS NULL")
            .selectExpr("old_id", f"merged_id AS {id_column}")
        )
        self.target.insert(table, rows.join(new_ids, "old_id"), self.load_id)
