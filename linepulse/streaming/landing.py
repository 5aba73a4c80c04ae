"""Streaming ingestion of CSV files from the landing zone, retaining every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linepulse.sources.csv_files import as_landing_lines, stream_deliveries
from linepulse.sources.landing import (
    DESTINATION_SCHEMAS,
    REJECTED_TABLE,
    resolve_file_layouts,
    route_lines,
)
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import create_small_df
from linepulse.storage.table import write_draft_tables
from linepulse.storage.warehouse import LOADS, RAW, Warehouse
from linepulse.streaming.feeds import (
    MAX_BATCH_BYTES,
    is_batch_committed,
    start_foreach_batch,
)

DATED_SCHEMAS = DESTINATION_SCHEMAS | {
    name: f"run_date date, {source.schema}" for name, source in SOURCES.items()
}


class LandingIngest:
    """Appends rows from incoming files to `raw.<source>_deliveries`, and rejected lines to a separate table.

    The tables are partitioned by run date. Each commits its latest batch ID atomically with
    the data, so a batch retried after a failure is appended only to the tables that have not committed it.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._tables = {
            name: warehouse.table(RAW, f"{name}_deliveries", "run_date")
            for name in DATED_SCHEMAS
        }

    def follow(self, landing_dir: str, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting `landing_dir/<run date>/<source>/*.csv`, at interval `every` or until caught up."""
        text_df = stream_deliveries(
            self._warehouse.spark, landing_dir, maxBytesPerTrigger=MAX_BATCH_BYTES
        )
        return start_foreach_batch(
            text_df,
            self.store,
            self._warehouse.path("checkpoints", "landing_ingest"),
            every,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = as_landing_lines(batch_df)
        parsed_df = route_lines(lines_df, resolve_file_layouts(lines_df))
        for name, draft in write_draft_tables(
            parsed_df, self._warehouse.path(LOADS), DATED_SCHEMAS, "run_date"
        ).items():
            if not is_batch_committed(self._tables[name], batch_id):
                self._tables[name].append(draft, batch_id=batch_id)

    def read(self, source: str) -> DataFrame:
        """Return all ingested rows for a source, including their `run_date`."""
        table = self._tables[source]
        return (
            table.read()
            if table.current
            else create_small_df(self._warehouse.spark, [], DATED_SCHEMAS[source])
        )

    def rejected_lines(self) -> DataFrame:
        return self.read(REJECTED_TABLE)
