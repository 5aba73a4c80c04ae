"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place exposes partial writes to readers and loses the table if the job fails. Here Spark
always writes to a new folder, and a small numbered JSON manifest then records which folders make up the table.
This is enough for the jobs to do without a transactional table format. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from linepulse.sources.tables import create_small_df
from linepulse.storage.files import Folder, OwnedFolder

DEFAULT_PARTITION = "all"
# Compact a partition once it reaches this many appends, to avoid accumulating small files.
MAX_APPENDS = 64
# How long to retain superseded folders, for queries that are still reading an earlier version.
RETENTION_SECONDS = 6 * 3600


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, the folders of each partition and the commit metadata (`note`).

    If `query` is set, the table's content is the result of that SQL over the stored `{rows}`.
    """

    schema: str
    folders: dict[str, list[str]]
    note: dict = field(default_factory=dict)
    partition: str | None = None
    query: str | None = None

    def paths(self, partitions: Iterable[str] | None = None) -> list[str]:
        selected = self.folders if partitions is None else partitions
        return [
            path for partition in selected for path in self.folders.get(partition, [])
        ]

    def read(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        paths = self.paths(partitions)
        df = (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self.schema)
        )
        return spark.sql(self.query, rows=df) if self.query else df


def write_draft_tables(
    rows: DataFrame,
    parent: str,
    schemas: Mapping[str, str],
    partition: str | None = None,
) -> dict[str, TableVersion]:
    """Write several draft tables under `parent` in one pass. `destination` routes each row to a table in `schemas`."""
    spark = rows.sparkSession
    path = f"{OwnedFolder(spark, parent, 'data').path}/rows"
    if partition:
        rows.selectExpr("*", f"{partition} AS part").write.partitionBy(
            "destination", "part"
        ).parquet(path)
    else:
        rows.write.partitionBy("destination").parquet(path)
    drafts = {}
    for name, schema in schemas.items():
        folder = Folder(spark, f"{path}/destination={name}")
        folder.create()
        drafts[name] = TableVersion(
            schema,
            (
                _list_partition_folders(folder)
                if partition
                else {DEFAULT_PARTITION: [folder.path]}
            ),
        )
    return drafts


def _list_partition_folders(folder: Folder) -> dict[str, list[str]]:
    return {
        name.removeprefix("part="): [f"{folder.path}/{name}"] for name in folder.names()
    }


class StoredTable:
    """A table under `root`, optionally partitioned by the SQL expression `partition` (a non-null date or bucket ID).

    The partitioning is fixed when the table is first published. `on_publish` is called after every commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition: str | None = None,
        on_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._log = Folder(spark, f"{root}/versions")
        self._on_publish = on_publish
        self._last_used: dict[OwnedFolder, float] = {}
        self._number = 0
        self.current: TableVersion | None = None
        if manifests := self._log.names():
            self._number = int(manifests[-1].removesuffix(".json"))
            self.current = TableVersion(
                **json.loads(self._log.read_text(manifests[-1]))
            )
        self._partition = self.current.partition if self.current else partition

    @property
    def note(self) -> dict:
        """Metadata of the latest commit, such as a run date or batch ID."""
        return self.current.note if self.current else {}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        if self.current is None:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return self.current.read(self.spark, partitions)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of `rows`: at most one per calendar day or bucket."""
        partitions_df = rows.selectExpr(f"{self._partition} AS part").distinct()
        return sorted(
            row[0] for row in partitions_df.selectExpr("string(part)").collect()
        )

    def draft(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        **options: object,
    ) -> TableVersion:
        """Write `rows` as an uncommitted version. If `partitions` is given, every row must belong to one of them."""
        folder = OwnedFolder(self.spark, self.root, "data")
        path = f"{folder.path}/rows"
        if self._partition is None:
            partitions = [DEFAULT_PARTITION]
        if partitions is not None and len(partitions) == 1:
            rows.write.options(**options).parquet(path)
            folders = {name: [path] for name in partitions}
        else:
            # Rebalancing coalesces small partitions into few files and splits large ones across many tasks.
            rebalanced_df = rows.selectExpr("*", f"{self._partition} AS part").hint(
                "rebalance", "part"
            )
            rebalanced_df.write.options(**options).partitionBy("part").parquet(path)
            folders = _list_partition_folders(Folder(self.spark, path))
        self._last_used[folder] = time.monotonic()
        return TableVersion(rows.schema.toNullable().toDDL(), folders)

    def publish(self, version: TableVersion, **note: object) -> None:
        """Atomically commit `version`. Earlier versions stay readable for the retention period."""
        version = replace(version, note=note, partition=self._partition)
        self._log.add_text(f"{self._number + 1:010d}.json", json.dumps(asdict(version)))
        self._number += 1
        previous, self.current = self.current, version
        if self._on_publish:
            self._on_publish()
        self._remove_own_folders_except(
            version.paths() + (previous.paths() if previous else [])
        )

    def overwrite(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **note: object
    ) -> None:
        """Overwrite the whole table, or only `partitions`, which must cover `rows`. Any with no new rows is emptied."""
        draft = self.draft(rows, partitions)
        unchanged_folders = {}
        if partitions is not None and self.current:
            unchanged_folders = {
                name: paths
                for name, paths in self.current.folders.items()
                if name not in partitions
            }
        self.publish(
            TableVersion(draft.schema, unchanged_folders | draft.folders), **note
        )

    def append(self, rows: DataFrame | TableVersion, **note: object) -> None:
        """Append a DataFrame or an already written draft."""
        draft = rows if isinstance(rows, TableVersion) else self.draft(rows)
        folders = dict(self.current.folders) if self.current else {}
        for name, paths in draft.folders.items():
            folders[name] = folders.get(name, []) + paths
        if to_compact := [
            name for name, paths in folders.items() if len(paths) >= MAX_APPENDS
        ]:
            folders |= self.draft(
                TableVersion(draft.schema, folders).read(self.spark, to_compact),
                to_compact,
            ).folders
        self.publish(TableVersion(draft.schema, folders), **note)

    def upsert(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        **note: object,
    ) -> list[str]:
        """Rewrite the affected partitions by applying `merge_fn` to their old and new rows, and return their names."""
        if self.current is None:
            self.overwrite(merge_fn(rows), **note)
            return list(self.current.folders)
        if affected_partitions := self.partitions_of(rows):
            self.overwrite(
                merge_fn(self.read(affected_partitions).unionByName(rows)),
                affected_partitions,
                **note,
            )
        return affected_partitions

    def _remove_own_folders_except(self, active_paths: list[str]) -> None:
        now = time.monotonic()
        for folder, last_used in list(self._last_used.items()):
            if any(path.startswith(folder.path) for path in active_paths):
                self._last_used[folder] = now
            elif now - last_used >= RETENTION_SECONDS:
                folder.remove()
                del self._last_used[folder]
