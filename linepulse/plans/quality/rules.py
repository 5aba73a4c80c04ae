"""Config-driven data quality checks, defined in a table or in a YAML or JSON file."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from linepulse.operators.checks import (
    AcceptedValues,
    Check,
    ChecksFailed,
    NotNull,
    Relationship,
    Tables,
    Unique,
    find_failing_values,
    run_checks,
    get_schema_error,
)
from linepulse.operators.joins import union_all
from linepulse.sources.tables import read_sources, read_table, create_small_df
from linepulse.storage.scratch import materialize
from linepulse.storage.warehouse import QUALITY, Warehouse

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)

# Maximum number of distinct checks per query. Larger rule sets run as consecutive queries.
CHECKS_PER_QUERY = 200
# The columns that define a rule. Rules are deduplicated on these before evaluation.
DEFINITION_COLUMNS = (
    "check_type",
    "table_name",
    "column_name",
    "accepted_values",
    "parent_table",
    "parent_column",
)
REPORT_SCHEMA = "rule_id bigint, check_name string, status string, failures bigint"
MAX_RULES_IN_MESSAGE = 50


def parse_rule_file(text: str) -> list[dict]:
    """Parse a file's `checks` entries into dicts matching the check_rules schema. YAML requires PyYAML."""
    entries = (yaml.safe_load(text) if yaml else json.loads(text))["checks"]
    return [
        {
            "rule_id": rule_id,
            "check_name": entry.get("name"),
            "check_type": entry.get("type"),
            "table_name": entry.get("table", entry.get("child_table")),
            "column_name": entry.get("column", entry.get("child_column")),
            "accepted_values": entry.get("values"),
            "parent_table": entry.get("parent_table"),
            "parent_column": entry.get("parent_column"),
        }
        for rule_id, entry in enumerate(entries, start=1)
    ]


def run_rules(
    spark: SparkSession, rules: Sequence[Mapping], tables: Tables
) -> DataFrame:
    """Return one 'passed' or 'failed' row per rule. A rule that can't run gets 'error' without affecting others."""
    results_by_id = {}
    for chunk in _chunks(iter(rules)):
        runnable_checks = _get_runnable_checks(chunk, tables)
        for rule_id, result in zip(
            runnable_checks, run_checks(list(runnable_checks.values()), tables)
        ):
            results_by_id[rule_id] = (
                "passed" if result.passed else "failed",
                result.failures,
            )
    rows = [
        (
            rule["rule_id"],
            rule["check_name"],
            *results_by_id.get(rule["rule_id"], ("error", None)),
        )
        for rule in rules
    ]
    return create_small_df(spark, rows, REPORT_SCHEMA)


def require_all_rules_passed(report_df: DataFrame) -> None:
    """Raise `ChecksFailed` if any rules failed or errored, attaching the report and listing the first of them."""
    failed_df = report_df.where("status <> 'passed'")
    if messages := [
        f"rule {rule.rule_id}: {rule.status}"
        for rule in failed_df.orderBy("rule_id").take(MAX_RULES_IN_MESSAGE)
    ]:
        raise ChecksFailed(
            f"{failed_df.count()} unmet; {'; '.join(messages)}", report_df
        )


def rule_driven_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all user-defined rules in check_rules, then write and return the report.

    If `strict` is set and any rule does not pass, raise `ChecksFailed` with the report attached.
    """
    rule_table = _RuleTable(spark, data_dir)
    result_dfs = [
        run_rules(spark, chunk, rule_table.tables).drop("check_name")
        for chunk in rule_table.distinct_chunks()
    ]
    report_df = rule_table.for_every_rule(result_dfs, REPORT_SCHEMA)
    stored_df = Warehouse(spark, warehouse_dir).replace(
        QUALITY, "rule_report", report_df
    )
    if strict:
        require_all_rules_passed(stored_df)
    return stored_df


def rule_failure_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each value that violates a rule in check_rules, as a string with its row count, for owners to fix."""
    rule_table = _RuleTable(spark, data_dir)
    result_dfs = [
        materialize(
            find_failing_values(runnable_checks, rule_table.tables).withColumnRenamed(
                "number", "rule_id"
            )
        )
        for chunk in rule_table.distinct_chunks()
        if (runnable_checks := _get_runnable_checks(chunk, rule_table.tables))
    ]
    failures_df = rule_table.for_every_rule(
        result_dfs, "rule_id bigint, value string, row_count bigint"
    )
    return Warehouse(spark, warehouse_dir).replace(
        QUALITY, "rule_failure_values", failures_df
    )


class _RuleTable:
    """The check_rules table. Rules that share a definition are evaluated once, under the lowest rule ID."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._rules = read_table(spark, data_dir, "check_rules")
        self._distinct = self._rules.groupBy(
            struct(*DEFINITION_COLUMNS).alias("definition")
        ).agg(F.min("rule_id").alias("evaluated_id"))
        self.tables = read_sources(spark, data_dir) | {"check_rules": self._rules}

    def distinct_chunks(self) -> Iterator[list[Mapping]]:
        rules_df = self._distinct.selectExpr(
            "evaluated_id AS rule_id", "NULL AS check_name", "definition.*"
        )
        return _chunks(rule.asDict() for rule in rules_df.toLocalIterator())

    def for_every_rule(self, result_dfs: Sequence[DataFrame], schema: str) -> DataFrame:
        """Join the results back to every rule with the same definition and select the columns in `schema`."""
        empty_df = create_small_df(self._spark, [], schema)
        if not result_dfs:
            return empty_df
        return (
            self._rules.select(
                "rule_id", "check_name", struct(*DEFINITION_COLUMNS).alias("definition")
            )
            .join(self._distinct, "definition")
            .join(
                union_all(result_dfs).withColumnRenamed("rule_id", "evaluated_id"),
                "evaluated_id",
            )
            .select(*empty_df.columns)
        )


def _chunks(rules: Iterator[Mapping]) -> Iterator[list[Mapping]]:
    while chunk := list(islice(rules, CHECKS_PER_QUERY)):
        yield chunk


def _get_runnable_checks(rules: Sequence[Mapping], tables: Tables) -> dict[int, Check]:
    runnable_checks = {}
    for rule in rules:
        check = _as_check(rule)
        error = (
            get_schema_error(check, tables)
            if check
            else "unknown type or no list of values"
        )
        if error:
            log.warning("rule %s can't run: %s", rule["rule_id"], error)
        else:
            runnable_checks[rule["rule_id"]] = check
    return runnable_checks


def _as_check(rule: Mapping) -> Check | None:
    target = (rule["table_name"], rule["column_name"])
    match rule["check_type"]:
        case NotNull.kind:
            return NotNull(*target)
        case Unique.kind:
            return Unique(*target)
        case Relationship.kind:
            return Relationship(*target, rule["parent_table"], rule["parent_column"])
        case AcceptedValues.kind if rule["accepted_values"] is not None:
            return AcceptedValues(
                *target, tuple(str(v) for v in rule["accepted_values"] if v is not None)
            )
    return None
