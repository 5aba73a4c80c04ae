"""Merge-on-read tables: changes are appended and merged at read time, so write cost scales with the batch size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from linepulse.storage.files import Folder
from linepulse.storage.table import DEFAULT_PARTITION, StoredTable, TableVersion

SELECT_ALL_SQL = "SELECT * FROM {rows}"
SELECT_DISTINCT_SQL = "SELECT DISTINCT * FROM {rows}"
MAX_PARTS = 16
# Tables with a `slot` column are sorted by it and use small Parquet pages, so slot lookups can skip most pages.
ROWS_PER_PAGE = 1024
# Above this many slots, the filter is likely to cost more than data skipping saves.
MAX_SLOTS_IN_FILTER = 256


def hash_slot(*columns: str) -> Column:
    return xxhash64(*columns).alias("slot")


def build_slot_filter(rows: DataFrame) -> Column:
    """Build a predicate that matches at least the slots in `rows` and can be pushed down to the Parquet page index."""

    def build_or_tree(slots: Sequence[int]) -> str:
        middle = len(slots) // 2
        return (
            f"({build_or_tree(slots[:middle])} OR {build_or_tree(slots[middle:])})"
            if middle
            else f"slot = {slots[0]}L"
        )

    slots = [row.slot for row in rows.select("slot").take(MAX_SLOTS_IN_FILTER + 1)]
    return (
        expr(build_or_tree(slots))
        if 0 < len(slots) <= MAX_SLOTS_IN_FILTER
        else lit(bool(slots))
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A `table` that is read by applying the `merge` query to all appended `{rows}`, followed by the `shown` query.

    `merge` must preserve the columns and return the same result if any consecutive batches were already merged.
    This allows recent parts to be compacted once their total size reaches that of the preceding part, so a row is
    rewritten only a logarithmic number of times, and readers never scan more than `MAX_PARTS` parts.
    """

    table: StoredTable
    merge: str = SELECT_ALL_SQL
    shown: str = SELECT_ALL_SQL

    def read(self, key_filter: Column) -> DataFrame:
        """Return the merged rows that match `key_filter`, a predicate on the key columns."""
        version = self.table.current
        return self.merged(
            TableVersion(version.schema, version.folders)
            .read(self.table.spark)
            .where(key_filter)
        )

    def merged(self, rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(self.merge, rows=rows)

    def add(self, rows: DataFrame, **note: object) -> None:
        draft = self._draft(rows, in_ranges=False)
        paths = (
            self.table.current.paths() if self.table.current else []
        ) + draft.paths()
        if len(paths) > MAX_PARTS:
            sizes = [Folder(self.table.spark, path).size() for path in paths]
            compaction_start = next(
                (
                    index
                    for index, size in enumerate(sizes)
                    if size <= sum(sizes[index + 1 :])
                ),
                -2,
            )
            paths[compaction_start:] = self._draft(
                TableVersion(
                    draft.schema, {DEFAULT_PARTITION: paths[compaction_start:]}
                ).read(self.table.spark)
            ).paths()
        self._publish(draft.schema, paths, note)

    def replace(self, rows: DataFrame, **note: object) -> None:
        draft = self._draft(rows)
        self._publish(draft.schema, draft.paths(), note)

    def _publish(self, schema: str, paths: list[str], note: dict) -> None:
        query = (
            self.shown.format(rows=f"({self.merge})") if len(paths) > 1 else self.shown
        )
        self.table.publish(
            TableVersion(schema, {DEFAULT_PARTITION: paths}, query=query), **note
        )

    def _draft(self, rows: DataFrame, in_ranges: bool = True) -> TableVersion:
        """Merge and stage `rows`. `in_ranges` range-partitions long-lived parts so that each slot spans few files."""
        rows = self.merged(rows)
        if "slot" not in rows.columns:
            return self.table.draft(rows)
        if in_ranges:
            rows = rows.repartitionByRange("slot", xxhash64(*rows.columns))
        return self.table.draft(
            rows.sortWithinPartitions("slot"),
            **{"parquet.page.row.count.limit": ROWS_PER_PAGE},
        )
