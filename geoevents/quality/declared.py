"""Declarative data tests. Each test reports a violation count, so one failure never masks the others."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from geoevents.operators.projection import union_all
from geoevents.plans.star import Tables


@dataclass(frozen=True)
class DataTest:
    """A data quality rule for one column of one table."""

    table: str
    column: str
    name: ClassVar[str]

    def verdict(self, violations: Column) -> Column:
        """Return this test's result row as a struct."""
        return struct(
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
            lit(self.name).alias("test_name"),
            violations.alias("violations"),
        )


class RowTest(DataTest):
    """A rule evaluated on each row independently. All row tests on a table share one scan."""

    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""
        raise NotImplementedError


class ValueTest(DataTest):
    """A rule evaluated across all non-null values of a column."""

    def offenders(self, tables: Tables) -> DataFrame:
        """Return each failing ``value`` with its ``violations`` count."""
        raise NotImplementedError

    def value_counts(self, tables: Tables) -> DataFrame:
        """Return the ``count`` of each non-null ``value``. Hot keys collapse to one row, avoiding downstream skew."""
        return (
            tables[self.table]
            .select(col(self.column).alias("value"))
            .dropna()
            .groupBy("value")
            .count()
        )


class NotNull(RowTest):
    """Counts rows where the column is null. Empty strings pass."""

    name = "not_null"

    def is_broken(self) -> Column:
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowTest):
    """Counts rows whose non-null value is not in ``values``."""

    values: tuple
    name = "accepted_values"

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)


class Unique(ValueTest):
    """Counts values that occur more than once."""

    name = "unique"

    def offenders(self, tables: Tables) -> DataFrame:
        return (
            self.value_counts(tables)
            .filter("count > 1")
            .selectExpr("value", "1L as violations")
        )


@dataclass(frozen=True)
class Relationship(ValueTest):
    """Counts rows whose foreign key is missing from the column of the same name in ``parent``."""

    parent: str
    name = "relationships"

    def offenders(self, tables: Tables) -> DataFrame:
        parent_keys = tables[self.parent].select(col(self.column).alias("value"))
        return (
            self.value_counts(tables)
            .join(parent_keys, "value", "left_anti")
            .withColumnRenamed("count", "violations")
        )


WAREHOUSE_TESTS = (
    NotNull("stg", "category"),
    NotNull("stg", "latitude"),
    NotNull("stg", "longitude"),
    NotNull("dim_category", "category_id"),
    Unique("dim_category", "category_id"),
    NotNull("dim_category", "category_name"),
    Unique("dim_category", "category_name"),
    NotNull("dim_date", "date_id"),
    Unique("dim_date", "date_id"),
    NotNull("dim_date", "full_date"),
    Unique("dim_date", "full_date"),
    NotNull("dim_location", "location_id"),
    Unique("dim_location", "location_id"),
    NotNull("fct_events", "event_id"),
    NotNull("fct_events", "category_id"),
    Relationship("fct_events", "category_id", parent="dim_category"),
)


def run_tests(tables: Tables, tests: Sequence[DataTest] = WAREHOUSE_TESTS) -> DataFrame:
    """Return one row per test, with its ``violations`` count and ``passed`` flag."""
    reports, row_tests = [], defaultdict(list)
    for test in tests:
        if isinstance(test, RowTest):
            row_tests[test.table].append(test)
        else:
            reports.append(
                _aggregate_test_results(
                    test.offenders(tables),
                    [test.verdict(zeroifnull(F.sum("violations")))],
                )
            )
    for table_name, table_tests in row_tests.items():
        result_structs = [
            test.verdict(count_if(test.is_broken())) for test in table_tests
        ]
        reports.append(
            _aggregate_test_results(
                _filter_violations(tables[table_name], table_tests), result_structs
            )
        )
    return (
        union_all(reports)
        .select(inline("verdicts"))
        .withColumn("passed", col("violations") == 0)
    )


def get_failing_rows(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return each failing row once per test it fails, with that test's ``column_name`` as the first column."""
    failed_columns = array_compact(
        array(*(when(test.is_broken(), test.column) for test in tests))
    )
    return _filter_violations(df, tests).select(
        explode(failed_columns).alias("column_name"), *df.columns
    )


def _filter_violations(df: DataFrame, tests: Sequence[RowTest]) -> DataFrame:
    """Return the rows that fail any test. Predicate pushdown lets the scan skip row groups with no violations."""
    return df.filter(reduce(or_, (test.is_broken() for test in tests)))


def _aggregate_test_results(
    df: DataFrame, result_structs: Sequence[Column]
) -> DataFrame:
    return df.agg(array(*result_structs).alias("verdicts"))
