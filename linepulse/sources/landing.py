"""Parse the landing lines of delivered CSV files using their headers and the declared schemas.

Landing lines are rows of (file_name, line_no, run_date, source_name, line_text). Every file has its own
header, so columns may be reordered or added from one file to the next. Each header is mapped to the
positions of the declared columns and joined to its lines, which are then parsed in parallel across
partitions. No file has to be processed by a single task, and one scan covers all sources.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linepulse.functions.csv_text import split_record, try_cast_field, unescape
from linepulse.operators.joins import lookup_join
from linepulse.sources.registry import SOURCES, Source
from linepulse.storage.scratch import materialize

IS_HEADER = "line_no = 1"
IS_DATA_LINE = "line_no > 1 AND line_text <> ''"

REJECTED_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "run_date": "date",
    "source_name": "string",
    "reason": "string",
    "bad_column": "string",
    "line_text": "string",
}
REJECTED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in REJECTED_COLUMNS.items()
)
REJECTED_TABLE = "rejected_lines"
DESTINATION_SCHEMAS = {name: source.schema for name, source in SOURCES.items()} | {
    REJECTED_TABLE: REJECTED_SCHEMA
}
# source_name is null when a delivered file's path matches no source.
IS_EXPECTED = f"source_name IS NULL OR source_name IN {tuple(SOURCES)}"
UNKNOWN_SOURCE = "source"


def _map_columns_to_slots(source: Source) -> dict[str, str]:
    """Map each column to a typed parser slot, e.g. a source's second date column to 'date_2'."""
    type_counts: Counter[str] = Counter()
    slots = {}
    for name, data_type in source.columns.items():
        type_counts[data_type] += 1
        slots[name] = f"{data_type}_{type_counts[data_type]}"
    return slots


# Sources share the slots of each type, so the generated parser is only as large as the widest source needs. A slot
# for every column of every source would generate code too large for the JVM to compile, and run four times slower.
_SLOTS_BY_SOURCE = {
    name: _map_columns_to_slots(source) for name, source in SOURCES.items()
}
_ALL_SLOTS = sorted(
    {slot for slots in _SLOTS_BY_SOURCE.values() for slot in slots.values()}
)


def parse_header_names(line_col: str) -> Column:
    """Parse a header line into an array of column names, or null if it is empty or malformed."""
    return expr(
        f"CASE WHEN {line_col} <> '' THEN transform({split_record(line_col)}, f -> {unescape('f')}) END"
    )


def declared_column_names() -> Column:
    """Return the declared column names of a line's source, or null for an unknown source."""
    cases = (
        f"WHEN '{name}' THEN array{tuple(source.columns)}"
        for name, source in SOURCES.items()
    )
    return expr(f"CASE source_name {' '.join(cases)} END")


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return file_name, source_name and the `header` column names for each file with a parseable header."""
    first_lines = lines.where(IS_HEADER)
    headers = first_lines.select(
        "file_name", "source_name", parse_header_names("line_text").alias("header")
    )
    return headers.where("header IS NOT NULL")


def data_lines(
    lines: DataFrame, file_metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the non-empty data lines to the materialized `file_metadata` and split them into `fields`."""
    joined_df = lookup_join(
        lines.where(IS_DATA_LINE),
        file_metadata,
        "file_name",
        spread_by="line_no",
        how=how,
    )
    return joined_df.withColumn("fields", expr(split_record("line_text")))


def resolve_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the header `width` and each slot's field index, for files that list every declared column exactly once."""

    def build_position_sql(slot: str) -> str:
        cases = (
            f"WHEN '{source}' THEN '{name}'" for source, name in _get_slot_columns(slot)
        )
        return f"int(array_position(header, CASE source_name {' '.join(cases)} END)) - 1 AS {slot}_at"

    return materialize(
        extract_headers(lines)
        .withColumn("declared", declared_column_names())
        .where(
            "forall(declared, name -> size(filter(header, field -> field = name)) = 1)"
        )
        .selectExpr(
            "file_name", "size(header) AS width", *map(build_position_sql, _ALL_SLOTS)
        )
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, keeping lineage and raw text. Columns not in a line's source are null.

    `reason` is null for a valid line. Otherwise it is 'source' (the file matches no source), 'header' (the file has
    no row in `layouts`), 'shape' (malformed record, or a field count that differs from the header's) or 'type'
    (a cast failed; `bad_column` names the first failing column).
    """
    text_exprs = (
        f"nullif(get(fields, {slot}_at), '') AS {slot}_text" for slot in _ALL_SLOTS
    )
    cast_exprs = (
        f"{try_cast_field(f'{slot}_text', slot.partition('_')[0])} AS {slot}"
        for slot in _ALL_SLOTS
    )
    cast_slots = [slot for slot in _ALL_SLOTS if not slot.startswith("string")]
    bitmask_sql = " + ".join(
        f"if({slot} IS NULL AND {slot}_text IS NOT NULL, {1 << n}, 0)"
        for n, slot in enumerate(cast_slots)
    )
    # Wrap the bitmask in a generator to block predicate pushdown, which would repeat all the parsing.
    cast_errors_sql = f"explode(array(if(array_size(fields) = width, {bitmask_sql}, NULL))) AS misfits"
    source_no_cases = " ".join(
        f"WHEN '{name}' THEN {source_no}" for source_no, name in enumerate(SOURCES)
    )

    def build_bad_column_sql(source_no: int, slots: dict[str, str]) -> str:
        cases = (
            f"WHEN misfits & {1 << cast_slots.index(s)} > 0 THEN '{name}'"
            for name, s in slots.items()
            if s in cast_slots
        )
        return f"WHEN {source_no} THEN CASE {' '.join(cases)} END"

    def build_column_sql(name: str) -> str:
        conditions_by_slot: dict[str, list[str]] = {}
        for source_no, slots in enumerate(_SLOTS_BY_SOURCE.values()):
            if name in slots:
                conditions_by_slot.setdefault(slots[name], []).append(
                    f"source_no = {source_no}"
                )
        cases = (
            f"WHEN {' OR '.join(conditions)} THEN {slot}"
            for slot, conditions in conditions_by_slot.items()
        )
        return f"CASE {' '.join(cases)} END AS {name}"

    return (
        data_lines(lines.where(IS_EXPECTED), layouts, "left")
        .selectExpr(
            "*", *text_exprs, f"CASE source_name {source_no_cases} END AS source_no"
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr("*", cast_errors_sql)
        .selectExpr(
            *("file_name", "line_no", "run_date", "source_name"),
            f"""CASE WHEN source_name IS NULL THEN '{UNKNOWN_SOURCE}' WHEN width IS NULL THEN 'header'
                     WHEN misfits IS NULL THEN 'shape' WHEN misfits > 0 THEN 'type' END AS reason""",
            f"CASE source_no {' '.join(build_bad_column_sql(*entry) for entry in enumerate(_SLOTS_BY_SOURCE.values()))} END AS bad_column",
            "line_text",
            *map(
                build_column_sql,
                dict.fromkeys(
                    name for slots in _SLOTS_BY_SOURCE.values() for name in slots
                ),
            ),
        )
    )


def route_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse lines and add a `destination`, the source table or the rejected table, so one write covers all tables.

    Only rejected lines keep their raw text and lineage columns.
    """
    lineage_cols = ("file_name", "line_no", "source_name", "line_text")
    return parse_lines(lines, layouts).withColumns(
        {
            "destination": expr(f"if(reason IS NULL, source_name, '{REJECTED_TABLE}')"),
            **{
                name: expr(f"if(reason IS NULL, NULL, {name})") for name in lineage_cols
            },
        }
    )


def _get_slot_columns(slot: str) -> list[tuple[str, str]]:
    """Return the (source, column name) pairs mapped to `slot`."""
    return [
        (source, name)
        for source, slots in _SLOTS_BY_SOURCE.items()
        for name, column_slot in slots.items()
        if column_slot == slot
    ]
