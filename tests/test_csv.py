"""Tests for CSV parsing, type casting, line numbering and export. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from linepulse.functions.csv_text import try_cast_field
from linepulse.plans.ingest.inferred import load_inferred
from linepulse.plans.ingest.load import load_delivery
from linepulse.sources import landing, records
from linepulse.sources.csv_files import export_csv, read_csv, read_delivery
from linepulse.sources.registry import SOURCES, SUBSCRIBERS
from linepulse.sources.tables import read_table, create_small_df
from tests.comparison import assert_same_rows
from tests.datasets import (
    make_landing_lines,
    make_valid_files,
    write_delivery,
    write_tables,
)
from tests.measuring import task_metrics

RUN_DATE = date(2025, 7, 1)

RECORD_PARSING_CASES = {
    "a,,b,": ["a", "", "b", ""],
    " a , b ": [" a ", " b "],
    '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    '"""",x': ['"', "x"],
    '"two\nlines",📶': ["two\nlines", "📶"],
    '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    'a"b,c': None,
    '"open,c': None,
    '"a"b,c': None,
    ' "a",c': None,
    "a\nb": None,
}
TYPE_PARSING_CASES = {
    "bigint": {"-7": -7, "007": 7, "9" * 18: 10**18 - 1}
    | dict.fromkeys(("1" * 19, "+1", " 1", "1.0", "1\n", "٣")),
    "double": {"1": 1.0, "-.5": -0.5, "2E-3": 0.002}
    | dict.fromkeys(("NaN", "Infinity", "1e999", "1d", "1 ", "0x1")),
    "date": {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(("2025-02-29", "2025-1-1", "2025-01-01 ", "20250101")),
}


def test_only_valid_records_are_split(spark):
    lines_df = create_small_df(
        spark, [(line,) for line in RECORD_PARSING_CASES], "line string"
    )
    assert (
        dict(lines_df.select("line", landing.parse_header_names("line")).collect())
        == RECORD_PARSING_CASES
    )


@pytest.mark.parametrize("data_type", TYPE_PARSING_CASES)
def test_cast_accepts_only_strict_formats(spark, data_type):
    fields_df = create_small_df(
        spark, [(field,) for field in TYPE_PARSING_CASES[data_type]], "field string"
    )
    assert (
        dict(
            fields_df.selectExpr("field", try_cast_field("field", data_type)).collect()
        )
        == TYPE_PARSING_CASES[data_type]
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "swapped": [
            "note,dt,msisdn",
            "x,2025-05-31,1",
            'x,"",2',
            "",
            None,
            "x,3",
            "x,soon,many",
            "note,dt,msisdn",
        ],
        "renamed": ["MSISDN,dt", "4,2025-05-31"],
        "twice": ["msisdn,dt,dt", "5,2025-05-31,2025-05-31"],
    }
    rows = [
        row
        for name, lines in files.items()
        for row in make_landing_lines(RUN_DATE, "churn_label", lines, name)
    ]
    lines_df = read_table(
        spark, write_tables(tmp_path, landing_lines=rows), "landing_lines"
    )
    parsed = landing.parse_lines(
        lines_df, landing.resolve_file_layouts(lines_df)
    ).collect()
    assert {row.msisdn: row.dt for row in parsed if not row.reason} == {
        1: date(2025, 5, 31),
        2: None,
    }
    assert {
        row.line_text: (row.reason, row.bad_column) for row in parsed if row.reason
    } == {
        "x,3": ("shape", None),
        "x,soon,many": ("type", "msisdn"),
        "note,dt,msisdn": ("type", "msisdn"),
        "4,2025-05-31": ("header", None),
        "5,2025-05-31,2025-05-31": ("header", None),
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [
        "msisdn,dt",
        *(
            f"{line_no},2025-05-31" if line_no % 50 else ""
            for line_no in range(2, 1000)
        ),
    ]
    delivery_df = read_delivery(
        spark, write_delivery(tmp_path, {"churn_label": lines}), RUN_DATE
    )
    assert_same_rows(
        delivery_df.drop("file_name").collect(),
        [
            (line_no, RUN_DATE, "churn_label", line)
            for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_multiline_records_span_splits_and_truncated_lines_stay_separate(
    spark, settings, monkeypatch, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "90",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    monkeypatch.setattr(records, "CHUNK_LINES", 4)
    texts = [
        'msisdn,dt,"the\nclass"',
        '1,2025-06-01,"pasted:\n2,2025-06-02,Technical\nend"',
        '3,2025-06-01,"cut off',
        "4,2025-06-01,Billing",
        '5,"a\r\n\r\nsay ""hi""\r\nb","c\nd"',
        '"\n",",\n","\n"',
        '"\n"',
        '"\n"',
        '6,2025-06-01,"cut off too',
        '7,2025-06-01,"whole, and quoted"',
        '8,2025-06-01,stray"',
        '9,2025-06-01,"lone\rreturn' + "\nmore" * 60 + '"',
        '10,2025-06-01,"open at the end',
    ]
    (tmp_path / "complaints.csv").write_bytes(
        "".join(text + "\r\n"[n % 2 :] for n, text in enumerate(texts)).encode()
    )
    actual = sorted(
        read_delivery(spark, str(tmp_path), RUN_DATE)
        .select("line_no", "line_text")
        .collect()
    )
    assert [text for _, text in actual] == texts
    assert [line_no for line_no, _ in actual[:4]] == [1, 3, 6, 7]


def test_task_memory_is_bounded_for_large_multiline_file(
    spark, warehouse, monkeypatch, tmp_path
):
    monkeypatch.setattr(records, "CHUNK_LINES", 8000)
    tickets = (f'{msisdn},2025-06-01,"two\nlines"' for msisdn in range(60_000))
    delivery_dir = write_delivery(
        tmp_path / "delivery",
        {"complaints": [",".join(SOURCES["complaints"].columns), *tickets]},
    )
    with task_metrics(spark, tmp_path / "log") as tasks:
        load_delivery(warehouse, read_delivery(spark, delivery_dir, RUN_DATE))
    loaded_df = spark.table("raw.complaints").select("msisdn", "sr_classification")
    assert sorted(loaded_df.collect()) == [
        (msisdn, "two\nlines") for msisdn in range(60_000)
    ]
    assert max(task["Peak Execution Memory"] for task in tasks) < 24 << 20


def test_export_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_inferred_load_accepts_new_sources_and_columns_and_falls_back_to_string(
    spark, warehouse, tmp_path
):
    price_lines = [f"{i},{i},2025-01-01" for i in range(500)]
    rows = make_landing_lines(
        RUN_DATE,
        "handsets",
        ["IMEI,list.price,since", *price_lines, "500,n/a,2025-01-01", "501"],
    )
    rows += make_landing_lines(
        RUN_DATE, "handsets", ["weight,imei", "0.5,7", "weight,imei"], "2.csv"
    )
    rows += make_landing_lines(RUN_DATE, "Odd name", ["a"]) + make_landing_lines(
        RUN_DATE, "unusable", ["a,A", "1,2"]
    )
    tables = load_inferred(
        warehouse,
        read_table(spark, write_tables(tmp_path, landing_lines=rows), "landing_lines"),
    )
    assert {name: table.count() for name, table in tables.items()} == {
        "handsets": 502,
        "Odd name": 0,
    }
    expected_types = {
        "imei": "bigint",
        "list.price": "string",
        "since": "date",
        "weight": "double",
    }
    assert dict(spark.table("raw.handsets").dtypes) == expected_types
    rejected_df = spark.table("raw.rejected_lines").select("line_text", "reason")
    assert dict(rejected_df.collect()) == {
        "501": "shape",
        "weight,imei": "header",
        "1,2": "header",
    }


def test_export_round_trips_and_overwrites_only_on_success(
    spark, awkward_dir, tmp_path
):
    subscribers_df = read_table(spark, awkward_dir, "subscribers")
    export_dir = str(tmp_path / "export")
    export_csv(subscribers_df, export_dir)
    export_csv(subscribers_df.repartition(3), export_dir)
    with pytest.raises(Exception, match="lost"):
        export_csv(subscribers_df.where("isnull(raise_error('lost'))"), export_dir)
    expected = [
        tuple(None if value == "" else value for value in row)
        for row in subscribers_df.collect()
    ]
    actual = map(tuple, read_csv(spark, export_dir, SUBSCRIBERS.schema).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_read_csv_infers_types_without_schema(spark, tmp_path):
    write_delivery(tmp_path, make_valid_files())
    types = dict(read_csv(spark, str(tmp_path / "subscribers")).dtypes)
    assert (types["dt"], types["arpu"], types["p_segment"]) == (
        "date",
        "double",
        "string",
    )
