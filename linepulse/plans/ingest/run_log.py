"""Append-only log shared by all runs in a warehouse."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame

from linepulse.storage.files import Folder
from linepulse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "logged_at timestamp, run_date date, stage string, status string, failures bigint, rows_written bigint, "
    "problems array<string>"
)


class RunLog:
    """A run log stored as one small JSON file per entry, so that concurrent runs can append safely."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = Folder(warehouse.spark, warehouse.path("run_log"))
        self._folder.create()

    def append(self, run_date: date | None, **entry: object) -> None:
        now = datetime.now(timezone.utc)
        entry_json = json.dumps(
            {"logged_at": now.isoformat(), "run_date": run_date, **entry}, default=str
        )
        log.info(entry_json)
        self._folder.add_text(
            f"{now:%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}.json", entry_json + "\n"
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(ENTRY_SCHEMA).json(self._folder.path)
