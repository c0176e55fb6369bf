"""Tests that compare queries fully expressible in SQL with their reference SQL."""

import pytest

from geoevents.llm.queries import near_duplicate_groups, repeated_passages
from geoevents.llm.tables import SCHEMAS
from geoevents.operators.projection import create_literal_df
from geoevents.plain_sql import get_query_sql
from geoevents.sources.tables import table_path
from tests.llm.corpus import edge_case_rows
from tests.support import assert_matches_sql, write_tables


@pytest.fixture(scope="module")
def odd_texts(spark, tmp_path_factory) -> str:
    input_dir = write_tables(tmp_path_factory.mktemp("odd"))
    rows = enumerate(text for _, text in edge_case_rows())
    create_literal_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        table_path(input_dir, "documents")
    )
    return input_dir


@pytest.mark.parametrize("query", [near_duplicate_groups, repeated_passages])
@pytest.mark.parametrize("tables", ["sample_tables", "odd_texts"])
def test_query_matches_reference_sql(request, spark, query, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), input_dir, get_query_sql(query))
