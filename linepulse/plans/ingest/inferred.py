"""Load a delivery with inferred schemas, so that new sources and new columns reach the raw layer."""

from __future__ import annotations

import re
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    collect_list,
    expr,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
)

from linepulse.functions.csv_text import (
    narrowest_type,
    candidate_type_mask,
    try_cast_field,
)
from linepulse.operators.joins import lookup_join, union_all
from linepulse.operators.profile import compute_column_statistics, counts
from linepulse.plans.ingest.load import read_latest_delivery
from linepulse.session import run_concurrently
from linepulse.sources import landing
from linepulse.sources.tables import create_small_df
from linepulse.storage.scratch import split_by_partition, materialize
from linepulse.storage.warehouse import RAW, Warehouse

PROFILE_SCHEMA = (
    "source_name string, column_name string, data_type string, row_count bigint, null_count bigint, "
    "distinct_count bigint"
)
_REJECT_REASON_SQL = f"""CASE WHEN source_name IS NULL THEN '{landing.UNKNOWN_SOURCE}'
                   WHEN width IS NULL OR line_text = header_line THEN 'header'
                   WHEN array_size(fields) IS DISTINCT FROM width THEN 'shape' END"""


def table_name(source: str) -> str:
    """Return a source's raw table name, sanitising names that are reserved or not lowercase identifiers."""
    if re.fullmatch(r"[a-z_][a-z0-9_]*", source) and source != landing.REJECTED_TABLE:
        return source
    return f"source_{re.sub('[^a-z0-9]+', '_', source.lower())}_{crc32(source.encode()):08x}"


def load_inferred(warehouse: Warehouse, lines_df: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the raw table of each source with a valid file and return the stored tables by source name.

    A file is valid if its lowercased header names are non-empty and unique. Each table has the union of its files'
    columns, cast to the narrowest type that fits all values. Lines from invalid files, repeated headers, and lines
    that don't parse to the header's field count go to `raw.rejected_lines`.

    Lines are parsed and partitioned by source in a single pass; types are then inferred per partition.
    """
    headers_df = materialize(
        lines_df.where(landing.IS_HEADER)
        .where("source_name IS NOT NULL")
        .withColumn(
            "header",
            transform(
                landing.parse_header_names("line_text"), lambda name: lower(name)
            ),
        )
        .where(
            "NOT array_contains(header, '') AND size(array_distinct(header)) = size(header)"
        )
    )
    source_columns_df = materialize(
        headers_df.selectExpr("source_name", "posexplode(header) AS (position, name)")
        .groupBy("source_name", "name")
        .agg(avg("position").alias("position"))
        .groupBy("source_name")
        .agg(
            sort_array(collect_list(struct("position", "name")))["name"].alias("names")
        )
        .withColumn("part_name", sha2("source_name", 224))
    )
    layouts_df = lookup_join(
        headers_df, source_columns_df, "source_name", spread_by="file_name"
    ).selectExpr(
        "file_name",
        "part_name",
        "line_text AS header_line",
        "size(header) AS width",
        "transform(names, name -> int(array_position(header, name)) - 1) AS positions",
    )
    parsed_df = (
        landing.data_lines(lines_df, materialize(layouts_df), "left")
        .withColumns(
            {"reason": expr(_REJECT_REASON_SQL), "bad_column": lit(None).cast("string")}
        )
        .selectExpr(
            f"if(reason IS NULL, part_name, '{landing.REJECTED_TABLE}') AS part_name",
            "if(reason IS NULL, transform(positions, at -> get(fields, at)), NULL) AS fields",
            f"if(reason IS NULL, NULL, struct({', '.join(landing.REJECTED_COLUMNS)})) AS rejected",
        )
    )
    partitions = split_by_partition(parsed_df, "part_name")
    empty_df = parsed_df.where("false")

    def load_source(source: tuple[str, list[str], str]) -> tuple[str, DataFrame]:
        name, columns, partition = source
        return name, warehouse.replace(
            RAW,
            table_name(name),
            _cast_to_inferred_types(partitions.get(partition, empty_df), columns),
        )

    warehouse.replace(
        RAW,
        landing.REJECTED_TABLE,
        partitions.get(landing.REJECTED_TABLE, empty_df).select("rejected.*"),
    )
    return dict(
        run_concurrently(
            warehouse.spark, load_source, sorted(source_columns_df.collect())
        )
    )


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Return the data type and the row, null and distinct counts for each column of each table."""

    def profile_table(source: str, df: DataFrame) -> DataFrame:
        # Source column names may contain any character, so compute statistics on positional aliases.
        aliased_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
        index = substring("column_name", 2, 10).cast("int")
        column_name, data_type = (
            lit(list(values))[index] for values in zip(*df.dtypes)
        )
        return compute_column_statistics(aliased_df, aliased_df.columns, counts).select(
            lit(source), column_name, data_type, *counts("_")
        )

    empty_df = create_small_df(spark, [], PROFILE_SCHEMA)
    return union_all(
        [
            empty_df,
            *(
                profile_table(*table).toDF(*empty_df.columns)
                for table in tables.items()
            ),
        ]
    )


def raw_load_inferred(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every source in the latest delivery with an inferred schema and profile the stored tables."""
    _, lines_df = read_latest_delivery(spark, data_dir)
    return profile_tables(
        spark, load_inferred(Warehouse(spark, warehouse_dir), lines_df)
    )


def _cast_to_inferred_types(df: DataFrame, column_names: list[str]) -> DataFrame:
    fields_df = df.selectExpr(
        *(
            f"nullif(fields[{index}], '') AS _{index}"
            for index in range(len(column_names))
        )
    )
    type_masks = (
        f"bit_and(nvl2({field}, {candidate_type_mask(field)}, NULL))"
        for field in fields_df.columns
    )
    inferred_types = fields_df.selectExpr(*map(narrowest_type, type_masks)).first()

    def cast_column(field: str, data_type: str, name: str) -> Column:
        return expr(try_cast_field(field, data_type)).alias(name)

    return fields_df.select(
        *map(cast_column, fields_df.columns, inferred_types, column_names)
    )
