"""Declarative data quality checks, evaluated as a batch.

A list of checks costs one scan per table for row-level checks, and one shuffle per column type for all
uniqueness and relationship checks. Only `NotNull` treats nulls as failures.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from linepulse.operators.joins import union_all

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a table."""

    kind: ClassVar[str]
    table: str
    column: str
    _: KW_ONLY
    name: str | None = None

    @property
    def reads(self) -> list[tuple[str, str]]:
        return [(self.table, self.column)]

    def __str__(self) -> str:
        return self.name or f"{self.kind}({self.table}.{self.column})"


@dataclass(frozen=True)
class NotNull(Check):
    """Counts one failure per row whose value is null."""

    kind = "not_null"

    def offends(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Counts one failure per row whose string value doesn't exactly match one of `values`."""

    kind = "accepted_values"
    values: tuple[str, ...]

    def offends(self) -> Column:
        return isnotnull(self.column) & ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Unique(Check):
    """Counts one failure per value that occurs in more than one row."""

    kind = "unique"


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check. Counts one failure per row whose value is missing from the parent column."""

    kind = "relationships"
    parent_table: str
    parent_column: str

    @property
    def reads(self) -> list[tuple[str, str]]:
        return [(self.table, self.column), (self.parent_table, self.parent_column)]


@dataclass(frozen=True)
class CheckResult:
    check: Check
    checked_rows: int
    failures: int

    @property
    def passed(self) -> bool:
        return self.failures == 0

    def __str__(self) -> str:
        return f"{self.check}: {self.failures}"


class ChecksFailed(Exception):
    """Raised when a job's data fails its checks. `result` holds the DataFrame that the job would have returned."""

    def __init__(self, message: str, result: DataFrame | None = None):
        super().__init__(message)
        self.result = result


def raise_on_failed_checks(
    results: Sequence[CheckResult], report: DataFrame | None = None
) -> None:
    """Raise `ChecksFailed` listing every failed check, if there are any."""
    if failed := [str(result) for result in results if not result.passed]:
        raise ChecksFailed("; ".join(failed), report)


def get_schema_error(check: Check, tables: Tables) -> str | None:
    """Return an error message if `check` is incompatible with the table schemas, otherwise None."""
    types = []
    for table, column in check.reads:
        if table not in tables:
            return f"unknown table {table}"
        if column not in tables[table].columns:
            return f"unknown column {table}.{column}"
        types.append(_get_column_type(tables, table, column))
    if len(set(types)) > 1:
        return f"child is {types[0]} but parent is {types[1]}"
    if isinstance(check, AcceptedValues) and types != ["string"]:
        return f"{check.table}.{check.column} holds no text"
    return None


def run_checks(checks: Sequence[Check], tables: Tables) -> list[CheckResult]:
    """Evaluate all checks in one Spark query and return their results in the same order."""
    row_checks, key_checks = _group_checks(dict(enumerate(checks)), tables)
    result_dfs = [
        _count_failing_rows(group, tables[table]) for table, group in row_checks.items()
    ]
    result_dfs += [_count_failing_keys(group, tables) for group in key_checks.values()]
    rows = sorted(union_all(result_dfs).collect()) if result_dfs else []
    return [
        CheckResult(checks[check_id], row_count or 0, failures or 0)
        for check_id, row_count, failures in rows
    ]


def find_failing_values(checks: Mapping[int, Check], tables: Tables) -> DataFrame:
    """Return each check's failing values: the check id (`number`), the `value` as a string, and its `row_count`."""

    def explode_failures(
        check_exprs: Mapping[int, tuple[Column, Column, Column]],
    ) -> Column:
        entries = (
            when(
                is_failure,
                struct(lit(check_id), value, row_count).cast(
                    "struct<number bigint, value string, n bigint>"
                ),
            )
            for check_id, (is_failure, value, row_count) in check_exprs.items()
        )
        return inline(array(*entries))

    row_checks, key_checks = _group_checks(checks, tables)
    failure_dfs = [
        tables[table].select(
            explode_failures(
                {i: (c.offends(), col(c.column), lit(1)) for i, c in group.items()}
            )
        )
        for table, group in row_checks.items()
    ]
    for group in key_checks.values():
        value_counts, check_sql = _count_rows_per_value(group, tables)
        check_exprs = {
            i: (expr(is_failure), col("value"), col(count_col))
            for i, (count_col, is_failure) in check_sql.items()
        }
        failure_dfs.append(value_counts.select(explode_failures(check_exprs)))
    return (
        union_all(failure_dfs)
        .where("number IS NOT NULL")
        .groupBy("number", "value")
        .agg(F.sum("n").alias("row_count"))
    )


def _group_checks(
    checks: Mapping[int, Check], tables: Tables
) -> tuple[dict[str, dict], dict[str, dict]]:
    """Group row-level checks by table, and uniqueness and relationship checks by column type."""
    row_checks = defaultdict(dict)
    key_checks = defaultdict(dict)
    for check_id, check in checks.items():
        if error := get_schema_error(check, tables):
            raise ValueError(f"{check}: {error}")
        if isinstance(check, (Unique, Relationship)):
            key_checks[_get_column_type(tables, check.table, check.column)][
                check_id
            ] = check
        else:
            row_checks[check.table][check_id] = check
    return row_checks, key_checks


def _get_column_type(tables: Tables, table: str, column: str) -> str:
    return tables[table].schema[column].dataType.simpleString()


def _aggregate_check_results(
    df: DataFrame, aggregates: Mapping[int, tuple[str, str]]
) -> DataFrame:
    results = ", ".join(
        f"struct({check_id} AS number, {checked_rows} AS checked_rows, {failures} AS failures)"
        for check_id, (checked_rows, failures) in aggregates.items()
    )
    return df.selectExpr(f"array({results}) AS results").selectExpr("inline(results)")


def _count_failing_rows(
    checks: Mapping[int, NotNull | AcceptedValues], df: DataFrame
) -> DataFrame:
    flags_df = df.select(
        *(
            check.offends().alias(f"offends_{check_id}")
            for check_id, check in checks.items()
        )
    )
    return _aggregate_check_results(
        flags_df,
        {
            check_id: ("count(*)", f"count_if(offends_{check_id})")
            for check_id in checks
        },
    )


def _count_failing_keys(
    checks: Mapping[int, Unique | Relationship], tables: Tables
) -> DataFrame:
    value_counts, check_sql = _count_rows_per_value(checks, tables)
    aggregates = {
        check_id: (
            f"sum({count_col})",
            f"sum(if({is_failure}, {1 if isinstance(checks[check_id], Unique) else count_col}, 0))",
        )
        for check_id, (count_col, is_failure) in check_sql.items()
    }
    return _aggregate_check_results(value_counts, aggregates)


def _count_rows_per_value(
    checks: Mapping[int, Unique | Relationship], tables: Tables
) -> tuple[DataFrame, dict[int, tuple[str, str]]]:
    """Count the rows per `value` in every referenced column, so that neither check type needs a join.

    Also return, for each check, the name of the count column for its checked column and its SQL failure predicate.
    """
    columns = list(
        dict.fromkeys(column for check in checks.values() for column in check.reads)
    )
    occurrences = union_all(
        tables[table].selectExpr(f"`{column}` AS value", f"{slot} AS slot")
        for slot, (table, column) in enumerate(columns)
    )
    value_counts = occurrences.groupBy("value").agg(
        *(
            expr(f"count_if(slot = {slot}) AS rows_{slot}")
            for slot in range(len(columns))
        )
    )
    check_sql = {}
    for check_id, check in checks.items():
        count_col, *parent_count_cols = (
            f"rows_{columns.index(column)}" for column in check.reads
        )
        is_failure = (
            f"{count_col} > 0 AND {parent_count_cols[0]} = 0"
            if parent_count_cols
            else f"{count_col} > 1"
        )
        check_sql[check_id] = (count_col, f"value IS NOT NULL AND {is_failure}")
    return value_counts, check_sql
