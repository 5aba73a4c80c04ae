"""Stored tables organized into layers (raw, staging, marts, ...), each mapped to a Spark catalog namespace."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linepulse.storage.files import Folder, OwnedFolder
from linepulse.storage.scratch import shared_folder
from linepulse.storage.table import StoredTable, TableVersion

log = logging.getLogger(__name__)

RAW, STAGING, MARTS, QUALITY, STATE = LAYERS = (
    "raw",
    "staging",
    "marts",
    "quality",
    "state",
)
# Folder for data written to several raw tables in one pass.
LOADS = "loads"
EXPORTS = "exports"
# Sibling folder that superseded exports are moved to. Spark's readers ignore underscore-prefixed names.
REPLACED = "_replaced"
# Table property holding the root of the warehouse that owns a table or view.
OWNER = "linepulse.warehouse"
SCRATCH = "scratch"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_table_properties(properties: Mapping[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{_quote_literal(key)} = {_quote_literal(value)}' for key, value in properties.items())})"


class Warehouse:
    """Manages the tables under `root`, which defaults to a new scratch folder in the cluster's shared folder.

    `namespaces` maps layers to catalog namespaces. Each name is trimmed and used without a prefix; a
    layer mapped to None or a blank string uses the session's current namespace.

    A catalog name is used only if it is available, owned by this warehouse, or left by a scratch warehouse. On a
    conflict, a warehouse with a `root` raises an error, and a scratch warehouse adds a random suffix to the name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        namespaces: Mapping[str, str | None] | None = None,
    ):
        self.spark = spark
        self.root = (
            Folder(spark, root)
            if root
            else OwnedFolder(spark, shared_folder(spark), "warehouse")
        ).path
        self._namespaces = {layer: layer for layer in LAYERS} | dict(namespaces or {})
        self._tables: dict[tuple[str, str], StoredTable] = {}
        self._created: set[str] = set()
        self._owner = self.root if root else SCRATCH
        self._suffixes: dict[tuple[str, str], str] = {}

    def namespace(self, layer: str) -> str:
        return (
            self._namespaces[layer] or ""
        ).strip() or self.spark.catalog.currentDatabase()

    def name(self, layer: str, table: str) -> str:
        """The table's name in the catalog, such as `marts.mart_cx_kpi_rollup`."""
        return (
            f"{self.namespace(layer)}.{table}{self._suffixes.get((layer, table), '')}"
        )

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def section(self, label: str) -> Warehouse:
        """Return a nested warehouse with `label` appended to every namespace."""
        namespaces = {layer: f"{self.namespace(layer)}_{label}" for layer in LAYERS}
        return self._with_same_owner(self.path("sections", label), namespaces)

    def reopened(self) -> Warehouse:
        """Return a new instance of this warehouse with only its persisted state, as after a job restart."""
        return self._with_same_owner(self.root, self._namespaces)

    def table(
        self, layer: str, table: str, partition: str | None = None
    ) -> StoredTable:
        """Return a stored table. Every commit updates its catalog entry, unless it is a job's private state table."""
        if (layer, table) not in self._tables:
            on_publish = (
                None if layer == STATE else partial(self.register, layer, table)
            )
            self._tables[layer, table] = StoredTable(
                self.spark, self.path(layer, table), partition, on_publish
            )
        return self._tables[layer, table]

    def published(self) -> list[tuple[str, str]]:
        """List the layer and name of every table published here, by this application or an earlier one."""
        return [table for table in self._table_folders() if self.table(*table).current]

    def unused_folders(self) -> list[str]:
        """List unreferenced data folders: superseded versions and exports, and uncommitted drafts.

        A run deletes only the folders it wrote, so these are left to the operator's retention job.
        """
        section_names = Folder(self.spark, self.path("sections")).names()
        warehouses = [self, *map(self.section, section_names)]
        active_paths = {
            path
            for wh in warehouses
            for table in wh.published()
            for path in wh.table(*table).current.paths()
        }
        data_folders = (folder for wh in warehouses for folder in wh._data_folders())
        replaced_exports = Folder(self.spark, self.path(EXPORTS, REPLACED))
        unused = [
            folder
            for folder in data_folders
            if not any(path.startswith(folder) for path in active_paths)
        ]
        return unused + [
            f"{replaced_exports.path}/{name}" for name in replaced_exports.names()
        ]

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def replace(
        self, layer: str, table: str, rows: DataFrame, **note: object
    ) -> DataFrame:
        """Overwrite the table with `rows` and read it back."""
        self.publish(layer, table, self.table(layer, table).draft(rows), **note)
        return self.read(layer, table)

    def publish(
        self, layer: str, table: str, version: TableVersion, **note: object
    ) -> None:
        """Commit an already written version and update the table's catalog entry."""
        self.table(layer, table).publish(version, **note)

    def register(self, layer: str, table: str) -> None:
        """Register the latest version in the catalog, even if an earlier application published it.

        A table that may span multiple folders is registered as a view over its current folders.
        """
        version = self.table(layer, table).current
        if version is None:
            raise FileNotFoundError(
                f"{self.name(layer, table)} has not been published in {self.root}"
            )
        if (
            version.partition is None
            and version.query is None
            and len(version.paths()) == 1
        ):
            self.attach(layer, table, version.paths()[0], version.schema)
            return
        if any(Folder(self.spark, path).names() for path in version.paths()):
            folders = ",".join(
                path.removeprefix(f"{self.root}/") for path in version.paths()
            )
            columns = ", ".join(
                f"`{name}`" for name in StructType.fromDDL(version.schema).names
            )
            source_sql = f"SELECT {columns} FROM parquet.`{self.root}/{{{folders}}}`"
        else:
            source_sql = (
                f"SELECT inline(CAST(array() AS array<struct<{version.schema}>>))"
            )
        query = (
            version.query.format(rows=f"({source_sql})")
            if version.query
            else source_sql
        )
        self.create_view(
            layer, table, query, f"The current rows of {self.path(layer, table)}"
        )

    def attach(
        self, layer: str, table: str, path: str, schema: str | None = None
    ) -> None:
        """Register existing Parquet files as an external table, without copying them."""
        name, entry = self._claim(layer, table)
        path = Folder(self.spark, path).path
        table_schema = (
            StructType.fromDDL(schema)
            if schema
            else self.spark.read.parquet(path).schema
        )
        # Spark would read the old files to resolve the schema, so store it in the table properties with the owner.
        properties = {
            OWNER: self._owner,
            "linepulse.columns": table_schema.simpleString(),
        }
        if (
            entry.get("type") == "EXTERNAL"
            and properties.items() <= entry["table_properties"].items()
        ):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(path)}")
            return
        if entry:
            self.spark.sql(
                f"DROP {'VIEW' if entry['type'] == 'VIEW' else 'TABLE'} {name}"
            )
        location = f"USING parquet LOCATION {_quote_literal(path)}"
        self.spark.sql(
            f"CREATE TABLE {name} ({table_schema.toDDL()}) {location} {_format_table_properties(properties)}"
        )

    def create_view(self, layer: str, view: str, query: str, comment: str) -> None:
        name, entry = self._claim(layer, view)
        if entry.get("type") == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {name}")
        metadata_clauses = f"COMMENT {_quote_literal(comment)} {_format_table_properties({OWNER: self._owner})}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} {metadata_clauses} AS {query}")

    def _with_same_owner(
        self, root: str, namespaces: Mapping[str, str | None]
    ) -> Warehouse:
        warehouse = Warehouse(self.spark, root, namespaces)
        warehouse._owner = self._owner
        return warehouse

    def _claim(self, layer: str, table: str) -> tuple[str, dict]:
        """Ensure the namespace exists, then return a usable catalog name and its existing entry (empty if none)."""
        namespace = self.namespace(layer)
        name = self.name(layer, table)
        if namespace not in self._created:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(self.path(layer))}"
            )
            self._created.add(namespace)
        if not self.spark.catalog.tableExists(name):
            return name, {}
        entry = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
        )
        owner = entry.get("table_properties", {}).get(OWNER)
        if entry["type"] != "MANAGED" and owner in (self._owner, SCRATCH):
            return name, entry
        if self._owner != SCRATCH:
            raise FileExistsError(
                f"{name} belongs to {owner or 'someone else'}; give this layer another namespace"
            )
        self._suffixes[layer, table] = f"_{uuid4().hex[:8]}"
        log.warning("%s is taken, so this run uses %s", name, self.name(layer, table))
        return self.name(layer, table), {}

    def _table_folders(self) -> list[tuple[str, str]]:
        return [
            (layer, table)
            for layer in LAYERS
            for table in Folder(self.spark, self.path(layer)).names()
        ]

    def _data_folders(self) -> list[str]:
        parents = (
            Folder(self.spark, self.path(*parts))
            for parts in [*self._table_folders(), (LOADS,)]
        )
        return [
            f"{parent.path}/{name}"
            for parent in parents
            for name in parent.names()
            if name.startswith("data-")
        ]
