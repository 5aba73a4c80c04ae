"""Incrementally update the stored mart when one source changes and the other five are static."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from linepulse.operators.joins import null_safe_join, lookup_join
from linepulse.plans.mart.rollup import (
    MART,
    MART_KEYS,
    build_line_facts,
    roll_up,
    summarise_source,
)
from linepulse.sources.registry import KEY
from linepulse.sources.tables import read_sources
from linepulse.storage.merged import (
    SELECT_DISTINCT_SQL,
    MergeOnReadTable,
    hash_slot,
    build_slot_filter,
)
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import MARTS, STATE, Warehouse

# A cell is keyed by all mart keys except complaint class. Tickets can change a line's class but never its cell.
CELL_KEYS = tuple(key for key in MART_KEYS if key != "sr_classification")
# An update writes all groups of a cell under a new revision, which supersedes the cell's earlier groups.
_LATEST_GROUPS_SQL = f"""
    SELECT * EXCEPT (latest)
    FROM (SELECT *, max(revision) OVER (PARTITION BY {", ".join(CELL_KEYS)}) AS latest FROM {{rows}})
    WHERE revision = latest"""


class IncrementalMart:
    """Maintains `marts.<name>` incrementally from `live_source`, either complaints or a network source.

    The joined summaries of the five static sources are stored once, clustered by cell, along with a line-to-cell
    index clustered by line. An update looks up the changed lines, stores their rows by cell, and recomputes only
    those cells. Recomputing instead of adding deltas keeps updates idempotent and avoids cumulative rounding errors.

    Live rows must already be materialized, with one row per line. The `merge` query reduces rows from multiple
    updates to one per `slot` and line; see `MergeOnReadTable`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        sources: Mapping[str, DataFrame],
        live_source: str,
        merge: str,
    ):
        self._mart = MergeOnReadTable(
            warehouse.table(MARTS, name),
            _LATEST_GROUPS_SQL,
            "SELECT * EXCEPT (revision) FROM {rows}",
        )
        self._facts = MergeOnReadTable(warehouse.table(STATE, f"{name}_line_facts"))
        self._cells = MergeOnReadTable(warehouse.table(STATE, f"{name}_line_cells"))
        self._live = MergeOnReadTable(
            warehouse.table(STATE, f"{name}_live_rows"), merge
        )
        self._live_source = live_source
        self._still = {
            source: df for source, df in sources.items() if source != live_source
        }

    def read(self) -> DataFrame:
        return self._mart.table.read()

    def rebuild(self, live_df: DataFrame) -> None:
        """Fully rebuild the mart from the current static sources and the live source rows in `live_df`."""
        self._facts.replace(
            materialize(
                build_line_facts(self._still).select("*", hash_slot(*CELL_KEYS))
            )
        )
        facts_df = self._facts.table.read()
        self._cells.replace(
            facts_df.select(KEY, col("slot").alias("cell_slot"), hash_slot(KEY))
        )
        self._live.replace(self._by_cell(facts_df, live_df))
        self._mart.replace(
            self._groups(facts_df, self._live.table.read(), revision=1), revision=1
        )

    def update(self, updates_df: DataFrame) -> None:
        """Merge new live source rows and recompute the affected cells."""
        if self._mart.table.current is None:
            self.rebuild(updates_df)
            return
        cells_df = self._cells.read(
            build_slot_filter(updates_df.select(hash_slot(KEY)))
        )
        cell_updates_df = self._by_cell(
            cells_df.selectExpr(KEY, "cell_slot AS slot"), updates_df
        )
        self._live.add(cell_updates_df)
        slot_filter = build_slot_filter(cell_updates_df)
        revision = self._mart.table.note["revision"] + 1
        facts_df = lookup_join(
            self._facts.read(slot_filter),
            cell_updates_df.select("slot").distinct(),
            "slot",
            KEY,
            "left_semi",
        )
        self._mart.add(
            self._groups(facts_df, self._live.read(slot_filter), revision),
            revision=revision,
        )

    @staticmethod
    def _by_cell(cells_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Join the changed rows to their cells, returning a row for each cell that a line belongs to."""
        return materialize(
            lookup_join(
                cells_df.select(KEY, "slot"),
                updates_df.drop("slot"),
                KEY,
                "slot",
                "inner",
            )
        )

    def _groups(
        self, facts_df: DataFrame, live_df: DataFrame, revision: int
    ) -> DataFrame:
        summary_df = summarise_source(
            self._live_source, live_df, unique_keys=True, per=["slot"]
        )
        return roll_up(facts_df.join(summary_df, ["slot", KEY], "left")).withColumn(
            "revision", lit(revision)
        )


class TicketMerger:
    """Applies batches of tickets to a stored mart. Only a line's first technical ticket affects the mart."""

    def __init__(self, warehouse: Warehouse, sources: Mapping[str, DataFrame]):
        name = f"{MART}_merged"
        self.mart = IncrementalMart(
            warehouse, name, sources, "complaints", SELECT_DISTINCT_SQL
        )
        self._known = MergeOnReadTable(warehouse.table(STATE, f"{name}_complainants"))

    def rebuild(self, tickets_df: DataFrame) -> None:
        """Fully rebuild the mart from `tickets_df`, discarding previously applied tickets."""
        complainants_df = self._complainants(tickets_df)
        self.mart.rebuild(complainants_df)
        self._known.replace(complainants_df.select(KEY, "slot"))

    def apply(self, tickets_df: DataFrame) -> None:
        if self._known.table.current is None:
            self.rebuild(tickets_df)
            return
        complainants_df = self._complainants(tickets_df)
        new_complainants_df = materialize(
            complainants_df.join(
                self._known.read(build_slot_filter(complainants_df)), KEY, "left_anti"
            )
        )
        if not new_complainants_df.isEmpty():
            # Update the mart first: if the job fails between the two writes, a retry reprocesses the same tickets.
            self.mart.update(new_complainants_df)
            self._known.add(new_complainants_df.select(KEY, "slot"))

    @staticmethod
    def _complainants(tickets_df: DataFrame) -> DataFrame:
        return materialize(
            summarise_source("complaints", tickets_df.where(isnotnull(KEY))).select(
                "*", hash_slot(KEY)
            )
        )


def diff_marts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the groups that were inserted, deleted or changed in subscriber count between two mart snapshots."""
    joined_df = null_safe_join(
        before_df.selectExpr(*MART_KEYS, "total_subs AS subs_before"),
        after_df.selectExpr(
            *MART_KEYS, "total_subs AS subs_after", "avg_arpu", "total_data_gb"
        ),
        MART_KEYS,
        "full",
    )
    return joined_df.where("subs_before IS DISTINCT FROM subs_after").selectExpr(
        *MART_KEYS,
        """CASE WHEN subs_before IS NULL THEN 'inserted'
                WHEN subs_after IS NULL THEN 'deleted'
                ELSE 'updated' END AS change""",
        "subs_before",
        "subs_after",
        "avg_arpu AS avg_arpu_after",
        "total_data_gb AS total_data_gb_after",
    )


def mart_incremental_complaints(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    new_from: date = date(2025, 6, 16),
) -> DataFrame:
    """Build the mart from the tickets before `new_from`, merge the remaining tickets and return the diff.

    The new tickets are applied twice to simulate an upstream retry; the second merge is a no-op.
    """
    sources = read_sources(spark, data_dir)
    is_before_cutoff = coalesce(col("dt") < new_from, lit(False))
    merger = TicketMerger(Warehouse(spark, warehouse_dir), sources)
    merger.rebuild(sources["complaints"].where(is_before_cutoff))
    before_df = merger.mart.read()
    merger.apply(sources["complaints"].where(~is_before_cutoff))
    merger.apply(sources["complaints"].where(~is_before_cutoff))
    return diff_marts(before_df, merger.mart.read())
