"""Builders for small test datasets. All numbers, sites and corrupted lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linepulse.report_dates import DEFAULT_END_DATE
from linepulse.sources.registry import HISTORIES, SCHEMAS, SOURCES, Source

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
HOT_KEY = 7

EDGE_CASE_STRINGS = (
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "#hash",
    "هاتف",
    "📶",
    "～",
    "long " * 1000,
)


def days_before_end(days: int) -> date:
    return DEFAULT_END_DATE - timedelta(days=days)


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with the schema of `table`, filling missing columns with nulls."""
    columns = (column.split(" ") for column in SCHEMAS[table].split(", "))
    schema = pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(directory: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to `directory` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(directory / f"{table}.parquet", table, tables.get(table, []))
    return str(directory)


def make_landing_lines(
    run_date: date, source: str, lines: Sequence[str | None], file_name: str = "1.csv"
) -> list[dict]:
    """Build the `landing_lines` rows for one delivered file."""
    metadata = {
        "file_name": f"{run_date}/{source}/{file_name}",
        "run_date": run_date,
        "source_name": source,
    }
    return [
        metadata | {"line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_valid_files(num_rows: int = 3) -> dict[str, list[str]]:
    """Return CSV lines, keyed by source, for a delivery that passes every test and check."""
    row_templates = {
        "subscribers": "{0},2025-05-01,PP,2024-01-0{0},Tablet,Mass,1{0}.5,100,0.9,0.01",
        "device_location": '{0},,"Mast {0}, roof",B',
        "network_voice": "{0},2025-06-30,0.98,0.02",
        "network_data": "{0},2025-06-30,8388608,4e6,0,25.0,",
        "complaints": "{0},2025-06-10,Technical",
        "churn_label": "{0},2025-05-31",
    }
    return {
        name: [
            ",".join(SOURCES[name].columns),
            *(template.format(msisdn) for msisdn in range(1, num_rows + 1)),
        ]
        for name, template in row_templates.items()
    }


def make_delivery_lines(
    run_date: date, files: Mapping[str, Sequence[str | None]]
) -> list[dict]:
    return [
        row
        for source, lines in files.items()
        for row in make_landing_lines(run_date, source, lines)
    ]


def write_delivery(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write a delivery to disk as CSV files, with one directory per source."""
    for source, lines in files.items():
        (directory / source).mkdir(parents=True)
        (directory / source / "1.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return str(directory)


def as_history(rows: Sequence[dict]) -> list[dict]:
    """Convert rows to history records, defaulting `record_id` to the index and `loaded_at` to the day after `dt`."""
    return [
        {
            "record_id": record_id,
            "loaded_at": datetime.combine(row["dt"] + timedelta(days=1), time.min),
        }
        | row
        for record_id, row in enumerate(rows)
    ]


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with realistic defects: nulls, duplicates, conflicts, ties, edge-case strings and a hot key."""
    rng = random.Random(seed)
    tables = {name: _make_dirty_source(rng, source) for name, source in SOURCES.items()}
    tables |= {
        name: _make_dirty_history(rng, source) for name, source in HISTORIES.items()
    }
    return tables | {
        "landing_lines": _make_dirty_landing(rng),
        "check_rules": _make_edge_case_rules(),
    }


def _make_dirty_row(rng: random.Random, source: Source, msisdn: int | None) -> dict:
    def generate_value(column: str, data_type: str) -> object:
        if rng.random() < 0.08:
            return None
        if column == "dt" and source.name == "subscribers":
            return days_before_end(rng.choice((0, 30, 60, 60, 90, 120)))
        if column == "dt":
            return days_before_end(
                rng.choice((0, 30, 60, 31, -1, *(rng.randrange(20) for _ in range(6))))
            )
        if data_type == "date":
            return days_before_end(
                60 + rng.choice((-5, 0, 30, 31, 60, 61, 90, 91, 180, 181, 20000))
            )
        if data_type == "string":
            valid = source.accepted_values.get(
                column, ("HUB", "HUB", "A", "B", "C", "D")
            )
            valid = rng.choice((valid[0], rng.choice(valid)))
            dirty = (
                valid.upper(),
                f" {valid} ",
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS),
            )
            return rng.choice(dirty) if rng.random() < 0.15 else valid
        if "ratio" in column:
            return rng.choice(
                (0.0, 0.03, 0.05, 1.0, -1.0, 97.0, round(rng.random(), 2), rng.random())
            )
        return rng.choice(
            (
                0.0,
                -1.0,
                1.005,
                -2.675,
                10.0,
                1e-7,
                round(rng.uniform(0, 99), 3),
                rng.random() * 1e7,
            )
        )

    return {
        column: generate_value(column, data_type)
        for column, data_type in source.columns.items()
    } | {"msisdn": msisdn}


def _make_dirty_source(rng: random.Random, source: Source) -> list[dict]:
    if source.one_row_per_line:
        msisdns = rng.sample(range(1, 161), 50 if source.name == "churn_label" else 140)
        msisdns += [*rng.sample(msisdns, 8), *[HOT_KEY] * 6, None, None]
    else:
        msisdns = [
            rng.choice((HOT_KEY, rng.randrange(1, 100), rng.randrange(1, 100), None))
            for _ in range(600)
        ]
    rows = [_make_dirty_row(rng, source, msisdn) for msisdn in msisdns]
    rows += rng.choices(rows, k=20)
    rng.shuffle(rows)
    return rows


def _make_dirty_history(rng: random.Random, source: Source) -> list[dict]:
    rows = []
    for record_id in rng.sample(range(10_000), 1200):
        row = _make_dirty_row(
            rng,
            source,
            rng.choice((HOT_KEY, rng.randrange(1, 20), rng.randrange(160) or None)),
        )
        load_date = (row["dt"] or DEFAULT_END_DATE) + timedelta(
            days=rng.choice((0, 1, 1, 1, 2, 40))
        )
        loaded_at = datetime.combine(load_date, rng.choice((time.min, time.max)))
        rows.append(row | {"record_id": record_id, "loaded_at": loaded_at})
    return rows + rng.choices(rows, k=60)


def _format_csv_line(values: Sequence[object]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return " ".join(buffer.getvalue().splitlines())


def _make_dirty_landing(rng: random.Random) -> list[dict]:
    """Build five deliveries, one per case: invalid header, valid data, unknown MSISDN, duplicate key, malformed files."""
    run_dates = [date(2025, 7, day) for day in range(1, 6)]
    valid_files = make_valid_files()
    rows = make_delivery_lines(
        run_dates[0], valid_files | {"churn_label": ["msisdn,DT", "1,2025-05-31"]}
    )
    rows += make_delivery_lines(run_dates[1], valid_files)
    rows += make_delivery_lines(
        run_dates[2], valid_files | {"churn_label": ["dt,msisdn", "2025-05-31,404"]}
    )
    rows += make_delivery_lines(
        run_dates[3],
        valid_files | {"churn_label": ["msisdn,dt", "1,", "1,", ",2025-05-31"]},
    )
    cast_edge_cases = (
        "NaN",
        "1e999",
        "1d",
        " 1",
        "1 ",
        "+1",
        "1.",
        ".5",
        "-",
        "1" * 19,
        "2025-02-30",
        "2025-1-1",
        "٣",
        "0x1",
    )
    for name, source in SOURCES.items():
        for file_no in range(2):
            header = rng.sample(
                [*source.columns, "note", "note"], len(source.columns) + 2
            )
            lines = [_format_csv_line(header)]
            for _ in range(40):
                row = _make_dirty_row(rng, source, rng.randrange(30) or None) | {
                    "note": rng.choice(EDGE_CASE_STRINGS)
                }
                if rng.random() < 0.3:
                    row[rng.choice(header)] = rng.choice(cast_edge_cases)
                line = _format_csv_line([row[column] for column in header])
                malformed_lines = (
                    line[: len(line) // 2],
                    f"{line},",
                    f'{line}"',
                    f'""{line}',
                    "",
                    None,
                    lines[0],
                    " ",
                )
                lines.append(
                    rng.choice(malformed_lines) if rng.random() < 0.2 else line
                )
            rows += make_landing_lines(run_dates[4], name, lines, f"{file_no}.csv")
    for file_no, header in enumerate(
        (None, "", 'msisdn,"dt', "msisdn,dt,dt", '"msisdn","dt"', "msisdn,dt,,")
    ):
        rows += make_landing_lines(
            run_dates[4],
            "churn_label",
            [header, '"5",""', "6,2025-05-31,,"],
            f"header-{file_no}.csv",
        )
    rows += make_landing_lines(
        run_dates[4], "churn_label", ["msisdn,dt", "8,2025-05-31"], "headless.csv"
    )[1:]
    return rows + make_landing_lines(run_dates[4], "handsets", ["imei,price", "1,2.5"])


def _make_edge_case_rules() -> list[dict]:
    columns = (
        "check_type",
        "table_name",
        "column_name",
        "accepted_values",
        "parent_table",
        "parent_column",
    )
    rules = [
        ("unique", "subscribers", "msisdn"),
        ("unique", "subscribers", "msisdn"),
        ("unique", "subscribers", "arpu"),
        ("unique", "check_rules", "accepted_values"),
        ("unique", "check_rules", "rule_id"),
        ("not_null", "complaints", "dt"),
        ("not_null", "complaints", "DT"),
        ("not_null", "subscriber_history", "dt"),
        ("not_null", None, "dt"),
        ("not_null", "complaints", None),
        ("NOT_NULL", "complaints", "dt"),
        (None, "complaints", "dt"),
        (
            "accepted_values",
            "subscribers",
            "line_type",
            ["PP", None, "it's", "back\\slash"],
        ),
        ("accepted_values", "subscribers", "line_type", []),
        ("accepted_values", "subscribers", "line_type", [None]),
        ("accepted_values", "subscribers", "line_type", None),
        ("accepted_values", "subscribers", "msisdn", ["7"]),
        ("relationships", "complaints", "msisdn", None, "subscribers", "msisdn"),
        ("relationships", "complaints", "msisdn", None, "complaints", "msisdn"),
        (
            "relationships",
            "device_location",
            "h09toh16_site",
            None,
            "device_location",
            "h01toh08_site",
        ),
        ("relationships", "complaints", "msisdn", None, "subscribers", "dt"),
        ("relationships", "complaints", "msisdn", None, "subscribers", None),
    ]
    return [
        dict(zip(columns, rule), rule_id=rule_id)
        for rule_id, rule in enumerate(rules, start=1)
    ]
