"""CSV I/O: read and write trusted extracts, and read untrusted deliveries as raw records."""

from __future__ import annotations

import re
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
)

from linepulse.functions.csv_text import has_odd_quotes
from linepulse.sources.records import repartition_by_chunk, merge_multiline_records
from linepulse.sources.registry import SOURCES
from linepulse.storage.files import Folder
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import REPLACED

# RFC 4180 with a header row, no whitespace trimming, and nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_NAME_SUFFIX_PATTERN = r"(?:/|\.csv(?:\.gz)?$)"
_DECLARED_SOURCE_PATTERN = rf".*[/=]({'|'.join(SOURCES)}){_NAME_SUFFIX_PATTERN}"

# Multiline CSV files are not splittable and are each read by a single task, so cap the output file size.
ROWS_PER_FILE = 2_000_000
# Marker file that identifies a folder as a complete export written by this library.
EXPORT_MARKER = "_LINEPULSE_EXPORT"


def export_csv(df: DataFrame, folder: str) -> None:
    """Overwrite `folder` with `df` as CSV, with a header in every file.

    Files are written to a hidden staging folder that is then renamed, so a failed write leaves the target unchanged.
    The previous export is moved to the sibling `_replaced` folder. Raises FileExistsError if `folder` is non-empty
    and is not an export.
    """
    spark = df.sparkSession
    target = Folder(spark, folder)
    if not target.is_empty() and not target.has(EXPORT_MARKER):
        raise FileExistsError(f"{target.path} holds something other than an export")
    parent_path, _, name = target.path.rpartition("/")
    parent = Folder(spark, f"{parent_path}/")
    staging_name = f"{name}-{uuid4().hex[:16]}"
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        f"{parent_path}/_{staging_name}"
    )
    Folder(spark, f"{parent_path}/_{staging_name}").add_text(EXPORT_MARKER, "")
    if parent.has(name):
        parent.rename(name, f"{REPLACED}/{staging_name}")
    parent.rename(f"_{staging_name}", name)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read well-formed CSV files. Without a `schema` the types are inferred, at the cost of another pass."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def list_delivery_dates(spark: SparkSession, landing_dir: str) -> list[date]:
    """Return the dates of the `yyyy-MM-dd` folders in `landing_dir`, oldest first."""
    return [
        date.fromisoformat(name)
        for name in Folder(spark, landing_dir).names()
        if re.fullmatch(_DATE_PATTERN, name)
    ]


def read_delivery(
    spark: SparkSession, folder: str, run_date: date, any_source: bool = False
) -> DataFrame:
    """Read the CSV files under `folder` as landing lines; see `as_landing_lines`.

    With `any_source`, each top-level file or subfolder is treated as a source of that name, even if undeclared.
    """
    text_df = _with_file_metadata(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    )
    if not any_source:
        return as_landing_lines(text_df, run_date)
    depth = len([part for part in Folder(spark, folder).path.split("/") if part])
    return as_landing_lines(
        text_df,
        run_date,
        rf"\A(?:[^/]+/+){{{depth}}}(?:\w+=)?(\w+){_NAME_SUFFIX_PATTERN}",
    )


def stream_deliveries(
    spark: SparkSession, landing_dir: str, **options: object
) -> DataFrame:
    """Stream the CSV files under `landing_dir` as raw text; pass each micro-batch to `as_landing_lines`."""
    return _with_file_metadata(
        spark.readStream.options(**options).text(
            landing_dir, lineSep="\n", recursiveFileLookup=True
        )
    )


def as_landing_lines(
    text_df: DataFrame,
    run_date: date | None = None,
    source_pattern: str = _DECLARED_SOURCE_PATTERN,
) -> DataFrame:
    """Return one row per CSV record: file_name, line_no (of its first line), run_date, source_name and line_text.

    source_name comes from a `<source>.csv` file name or a `<source>` ancestor folder, and is null otherwise.
    `run_date` defaults to the date of the nearest `yyyy-MM-dd` ancestor folder. Folders may also be named `key=value`.
    Records end with LF or CRLF, and quoted line breaks are preserved. Large files are still read in parallel:
    a line's number is its position within its input split plus the line count of all preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name")
    path_date = regexp_extract("file_name", f".*[/=]({_DATE_PATTERN})/", 1).try_cast(
        "date"
    )
    indexed_df = materialize(
        text_df.withColumn("row_id", monotonically_increasing_id())
    )
    splits = materialize(
        indexed_df.groupBy(*split_keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            count("*").alias("lines"),
            expr(f"count_if({has_odd_quotes('line_text')}) AS odd_lines"),
        )
        .withColumn(
            "lines_before",
            F.sum("lines").over(file_window.orderBy("split_start")) - col("lines"),
        )
        .withColumn("may_span_lines", F.sum("odd_lines").over(file_window) > 1)
        .withColumn("run_date", lit(run_date) if run_date else path_date)
        .withColumn(
            "source_name",
            nullif(regexp_extract("file_name", source_pattern, 1), lit("")),
        )
    )

    def assign_line_numbers(selected_splits: DataFrame) -> DataFrame:
        return indexed_df.join(selected_splits, split_keys).selectExpr(
            "file_name",
            "lines_before + row_id - first_row_id + 1 AS line_no",
            "run_date",
            "source_name",
            "line_text",
        )

    line_count, multiline_count = (
        n or 0
        for n in splits.selectExpr(
            "sum(lines)", "sum(if(may_span_lines, lines, 0))"
        ).first()
    )
    records = assign_line_numbers(splits.where("NOT may_span_lines"))
    if multiline_count:
        records = records.unionByName(
            merge_multiline_records(
                assign_line_numbers(splits.where("may_span_lines")), multiline_count
            )
        )
    strip_cr_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return (
        repartition_by_chunk(records, line_count)
        .drop("chunk")
        .withColumn("line_text", expr(strip_cr_sql))
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
