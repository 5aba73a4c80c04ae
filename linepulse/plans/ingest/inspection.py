"""Inspect landing files before or alongside the load to report problems to upstream producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, coalesce, col, count, expr, lit

from linepulse.functions.csv_text import narrowest_type, candidate_type_mask
from linepulse.sources import landing
from linepulse.sources.registry import SOURCES
from linepulse.sources.tables import read_table
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import QUALITY, Warehouse


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all values, falling back to string if any value doesn't fit."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    headers_df = materialize(landing.extract_headers(lines_df))
    values_df = (
        landing.data_lines(
            lines_df, headers_df.selectExpr("file_name", "size(header) AS width")
        )
        .selectExpr(
            "file_name",
            "posexplode(if(array_size(fields) = width, fields, NULL)) AS (index, field)",
        )
        .where("field <> ''")
    )
    type_mask = expr(f"bit_and({candidate_type_mask('field')}) AS bits")
    column_stats_df = values_df.groupBy("file_name", "index").agg(
        count("*").alias("filled"), type_mask
    )
    return (
        headers_df.selectExpr("file_name", "posexplode(header) AS (index, column_name)")
        .join(column_stats_df, ["file_name", "index"], "left")
        .select(
            "file_name",
            (col("index") + 1).alias("position"),
            "column_name",
            expr(narrowest_type("bits")).alias("inferred_type"),
            coalesce("filled", lit(0)).alias("filled_values"),
        )
    )


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file's header against its source's declared schema as exact, reordered, extended or unusable."""
    file_keys = ("file_name", "run_date", "source_name")
    # Aggregating strings requires a sort, so pre-aggregate to two rows per file first.
    files_df = (
        read_table(spark, data_dir, "landing_lines")
        .where(col("source_name").isin(*SOURCES))
        .groupBy(
            *file_keys, expr(f"if({landing.IS_HEADER}, line_text, NULL) AS header_line")
        )
        .agg(expr(f"count_if({landing.IS_DATA_LINE}) AS data_lines"))
        .groupBy(*file_keys)
        .agg(
            F.max("header_line").alias("header_line"),
            F.sum("data_lines").alias("data_lines"),
        )
        .withColumn(
            "header", coalesce(landing.parse_header_names("header_line"), array())
        )
        .withColumn("declared", landing.declared_column_names())
        .withColumn("missing", array_except("declared", "header"))
        .withColumn(
            "extra", expr("filter(header, name -> NOT array_contains(declared, name))")
        )
    )
    return files_df.selectExpr(
        "file_name",
        "run_date",
        "source_name",
        "array_join(missing, ',') AS missing_columns",
        "concat_ws(',', extra) AS extra_columns",
        """CASE WHEN size(missing) > 0 OR size(header) - size(extra) > size(declared) THEN 'unusable'
                WHEN size(extra) > 0 THEN 'extended'
                WHEN header <> declared THEN 'reordered'
                ELSE 'exact' END AS verdict""",
        "data_lines",
    )


def landing_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine landing lines that can't be loaded, with their position and reason, partitioned by run date."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    parsed_df = landing.route_lines(lines_df, landing.resolve_file_layouts(lines_df))
    quarantine_table = Warehouse(spark, warehouse_dir).table(
        QUALITY, landing.REJECTED_TABLE, "run_date"
    )
    quarantine_table.overwrite(
        parsed_df.where("reason IS NOT NULL").select(*landing.REJECTED_COLUMNS)
    )
    return quarantine_table.read()
