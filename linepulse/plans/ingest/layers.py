"""The raw and staging layers: one table and one view per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linepulse.operators.joins import union_all
from linepulse.operators.profile import compute_column_statistics, counts
from linepulse.session import run_concurrently
from linepulse.sources.csv_files import export_csv, read_csv
from linepulse.sources.registry import SOURCES, Source
from linepulse.sources.tables import read_table, table_path
from linepulse.storage.warehouse import EXPORTS, RAW, STAGING, Warehouse


def create_staging_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Create the staging views over the raw tables and return them by source name.

    Each view enforces the schema that downstream models rely on, without copying data or filtering rows.
    Creating a view fails if the raw table is missing a declared column.
    """

    def create_staging_view(source: Source) -> DataFrame:
        select_list = ", ".join(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in source.columns.items()
        )
        query = f"SELECT {select_list} FROM {warehouse.name(RAW, source.name)}"
        warehouse.create_view(STAGING, source.view, query, source.description)
        return warehouse.read(STAGING, source.view)

    return dict(
        zip(
            SOURCES,
            run_concurrently(warehouse.spark, create_staging_view, SOURCES.values()),
        )
    )


def stage_in_place(warehouse: Warehouse, data_dir: str) -> dict[str, DataFrame]:
    """Create the staging views over the existing Parquet sources without copying data."""

    def attach_source(name: str) -> None:
        warehouse.attach(RAW, name, table_path(data_dir, name))

    run_concurrently(warehouse.spark, attach_source, SOURCES)
    return create_staging_views(warehouse)


def register_published_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register previously published tables and views in the catalog and return them by catalog name."""
    tables = warehouse.published()
    run_concurrently(warehouse.spark, lambda table: warehouse.register(*table), tables)
    if all((RAW, name) in tables for name in SOURCES):
        create_staging_views(warehouse)
        tables += [(STAGING, source.view) for source in SOURCES.values()]
    return {warehouse.name(*table): warehouse.read(*table) for table in tables}


def staging_layer_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the six sources into the raw layer, create their staging views and profile each view's columns."""
    warehouse = Warehouse(spark, warehouse_dir)

    def load_source(name: str) -> None:
        warehouse.replace(RAW, name, spark.read.parquet(table_path(data_dir, name)))

    def profile_view(name: str, view_df: DataFrame) -> DataFrame:
        def build_stat_exprs(column: str) -> dict[str, str]:
            position = view_df.columns.index(column) + 1
            data_type = dict(view_df.dtypes)[column]
            return {
                "position": str(position),
                "data_type": f"'{data_type}'",
                **counts(column),
            }

        view_name = lit(warehouse.name(STAGING, SOURCES[name].view)).alias("view_name")
        return compute_column_statistics(
            view_df, view_df.columns, build_stat_exprs
        ).select(view_name, "*")

    run_concurrently(spark, load_source, SOURCES)
    return union_all(
        profile_view(name, view_df)
        for name, view_df in create_staging_views(warehouse).items()
    )


def source_csv_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export each source as CSV to `exports/<source>` and profile the written files so consumers can verify them."""
    warehouse = Warehouse(spark, warehouse_dir)

    def export_source(source: Source) -> DataFrame:
        def build_stat_exprs(column: str) -> dict[str, str]:
            is_string = source.columns[column] == "string"
            char_count_sql = (
                f"coalesce(sum(char_length({column})), 0)"
                if is_string
                else "bigint(NULL)"
            )
            return {**counts(column), "text_chars": char_count_sql}

        export_dir = warehouse.path(EXPORTS, source.name)
        export_csv(read_table(spark, data_dir, source.name), export_dir)
        exported_df = read_csv(spark, export_dir, source.schema)
        profile_df = compute_column_statistics(
            exported_df, list(source.columns), build_stat_exprs
        )
        return profile_df.select(lit(source.name).alias("source_name"), "*")

    return union_all(run_concurrently(spark, export_source, SOURCES.values()))
