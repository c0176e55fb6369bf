"""Helpers for building inputs and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geoevents.plain_sql import with_views
from geoevents.sources.tables import FIELDS, SCHEMAS, table_path


def data_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def record(
    category="caves",
    latitude="1",
    longitude="1",
    name=None,
    description=None,
    date=None,
    **others,
) -> dict:
    """Build a raw record, casting the non-null standard fields to strings."""
    values = (category, latitude, longitude, name, description, date)
    return {
        **{
            field: None if value is None else str(value)
            for field, value in zip(FIELDS, values)
        },
        **others,
    }


def arrow_table(rows: Iterable[Mapping], name: str) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def frame(
    spark: SparkSession, rows: Iterable[Mapping], name: str = "raw_places"
) -> DataFrame:
    """Build a DataFrame from rows using :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(rows, name))


def write_tables(tables_dir, **tables: Iterable[Mapping]) -> str:
    """Write a full set of input tables, empty where no rows are given."""
    os.makedirs(tables_dir, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), table_path(tables_dir, name)
        )
    return str(tables_dir)


def run_duckdb(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as conn:
        conn.execute("set TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def select(tables_dir: str, query_body: str) -> list[tuple]:
    """Run ``select <query_body>`` against the typed views of the input tables and return sorted rows."""
    return collect_sorted_rows(
        run_duckdb(tables_dir, with_views(f"select {query_body}"))
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(table[name].to_pylist() for name in columns or table.column_names)),
        key=_sort_key,
    )


def assert_same_rows(actual: Sequence[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"got {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, tables_dir: str, query: str
) -> None:
    """Assert that the result matches the query's values, types and column order, ignoring extra columns."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb(tables_dir, query)
    shared = [
        (field.name, field.type)
        for field in actual.schema
        if field.name in expected.column_names
    ]
    assert shared == [
        (field.name, field.type) for field in expected.schema
    ], f"{shared} against {expected.schema}"
    assert_same_rows(
        collect_sorted_rows(actual, *expected.column_names),
        collect_sorted_rows(expected),
    )


def distance_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the haversine distance in kilometres between two (latitude, longitude) pairs."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1.0, math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)))
    )


def parse_coordinate(text: str | None) -> float | None:
    """Parse a coordinate string, returning None if it is missing or invalid."""
    stripped = (text or "").strip(" \t\r\n")
    is_number = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", stripped
    )
    return float(stripped) + 0.0 if is_number and abs(float(stripped)) < 1e6 else None


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return set(map(frozenset, components.values()))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is not None, round(value, 8) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted
