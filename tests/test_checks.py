"""Tests for each data quality check type, failure reporting and row quarantine."""

from __future__ import annotations

from collections import Counter

import pytest

from linepulse.operators.checks import (
    AcceptedValues,
    ChecksFailed,
    NotNull,
    Relationship,
    Unique,
    find_failing_values,
    raise_on_failed_checks,
    run_checks,
)
from linepulse.plans.quality.quarantine import validate_sources
from linepulse.plans.quality.rules import rule_driven_checks, rule_failure_values
from linepulse.plans.quality.suites import (
    DATA_CHECKS,
    KEY_TESTS,
    declared_data_checks,
    model_key_tests,
)
from linepulse.sources.tables import read_sources, create_small_df
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import write_tables

# Each case is (check, expected failure count, [(failing value, row count), ...]).
CHECK_CASES = (
    (Unique("child", "id"), 1, [("9", 3)]),
    (Unique("parent", "kind"), 0, []),
    (NotNull("child", "id"), 2, [(None, 2)]),
    (NotNull("parent", "kind"), 0, []),
    (AcceptedValues("child", "kind", ("a",)), 3, [("A", 2), ("", 1)]),
    (AcceptedValues("child", "kind", ("a", "A", "")), 0, []),
    (Relationship("child", "id", "parent", "id"), 3, [("9", 3)]),
    (Relationship("parent", "id", "child", "id"), 0, []),
)


@pytest.fixture(scope="module")
def tables(spark):
    child_rows = [(1, "a"), (9, "A"), (9, "A"), (9, ""), (None, None), (None, "a")]
    parent_rows = [(1, "x"), (1, "y"), (None, "z")]
    schema = "id int, kind string"
    return {
        "child": create_small_df(spark, child_rows, schema),
        "parent": create_small_df(spark, parent_rows, schema),
    }


def test_each_check_type_counts_failures(tables):
    results = run_checks([check for check, *_ in CHECK_CASES], tables)
    assert [result.failures for result in results] == [
        failures for _, failures, _ in CHECK_CASES
    ]
    assert {(result.check.table, result.checked_rows) for result in results} == {
        ("child", 6),
        ("parent", 3),
    }


def test_reports_failing_values_with_row_counts(tables):
    failures_df = find_failing_values(
        {check_id: check for check_id, (check, *_) in enumerate(CHECK_CASES)}, tables
    )
    assert_same_rows(
        failures_df.collect(),
        [(n, *value) for n, (*_, values) in enumerate(CHECK_CASES) for value in values],
    )


def test_error_message_lists_exactly_the_failed_checks(tables):
    checks = [
        Unique("child", "id", name="one_child_each"),
        NotNull("parent", "kind"),
        NotNull("child", "id"),
    ]
    with pytest.raises(
        ChecksFailed, match=r"^one_child_each: 1; not_null\(child.id\): 2$"
    ):
        raise_on_failed_checks(run_checks(checks, tables))


@pytest.mark.parametrize(
    "check",
    [
        NotNull("nowhere", "id"),
        NotNull("child", "ID"),
        AcceptedValues("child", "id", ("1",)),
        Relationship("child", "id", "parent", "kind"),
    ],
    ids=str,
)
def test_invalid_check_raises(tables, check):
    with pytest.raises(ValueError):
        run_checks([check], tables)


def test_mart_has_eleven_key_tests_and_seven_data_checks():
    assert (len(KEY_TESTS), len(DATA_CHECKS)) == (11, 7)


@pytest.mark.parametrize(
    "job", [model_key_tests, declared_data_checks, rule_driven_checks]
)
def test_strict_jobs_fail_on_dirty_tables(spark, awkward_dir, job):
    with pytest.raises(ChecksFailed):
        job(spark, awkward_dir, strict=True)


def test_checks_do_not_modify_published_mart(spark, awkward_dir, warehouse):
    warehouse.replace("marts", "mart_cx_kpi_rollup", spark.range(3))
    for warehouse_dir in (warehouse.root, None):
        assert declared_data_checks(spark, awkward_dir, warehouse_dir).count() == 7
        assert spark.table("marts.mart_cx_kpi_rollup").count() == 3


def test_evaluates_large_rule_set(spark, tmp_path):
    base_rule = {
        "check_type": "accepted_values",
        "table_name": "subscribers",
        "column_name": "line_type",
    }
    rules = [
        base_rule | {"rule_id": rule_id, "accepted_values": [str(rule_id % 250)]}
        for rule_id in range(10_001)
    ]
    data_dir = write_tables(
        tmp_path, check_rules=rules, subscribers=[{"line_type": "0"}]
    )
    status_counts_df = rule_driven_checks(spark, data_dir).groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"passed": 41, "failed": 9960}
    assert rule_failure_values(spark, data_dir).count() == 9960


def test_failure_values_reconcile_with_rule_failure_counts(spark, data_dir):
    _, failed_rules = run_sql(
        """SELECT rule_id, check_type, failures
           FROM ${rule_driven_checks} JOIN check_rules USING (rule_id) WHERE status = 'failed'""",
        data_dir,
    )
    check_types = {rule_id: check_type for rule_id, check_type, _ in failed_rules}
    failure_counts = Counter()
    for row in rule_failure_values(spark, data_dir).collect():
        failure_counts[row.rule_id] += (
            1 if check_types[row.rule_id] == "unique" else row.row_count
        )
    assert failure_counts == {
        rule_id: failures for rule_id, _, failures in failed_rules
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_valid_and_quarantined_rows_reconcile_with_source(
    spark, awkward_dir, warehouse
):
    sources = read_sources(spark, awkward_dir)
    validated = validate_sources(warehouse, sources)
    quarantined_rows = validated.quarantine.collect()
    for name, source_df in sources.items():
        row_counts = Counter(map(tuple, validated.kept[name].collect()))
        for row in quarantined_rows:
            if row.source_name == name:
                row_counts[
                    tuple(row[column] for column in source_df.columns)
                ] += row.copies
        assert row_counts == Counter(map(tuple, source_df.collect())), name
