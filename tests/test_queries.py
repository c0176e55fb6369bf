"""Run every catalog query against sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from geoevents.catalog import get_all_queries
from geoevents.plain_sql import has_sql, get_query_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = get_all_queries()
INPUTS = ("sample_tables", "awkward_tables", "empty_tables")

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
# The two joins between probes and the root of a nearest-neighbour index, whose size is bounded.
ALLOWED_ROOT_OPERATORS = ["BroadcastNestedLoopJoin"] * 2


def assert_scalable(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    matches = re.findall(UNSCALABLE_OPERATORS, plan)
    assert not matches or (
        "witnesses" in plan and matches == ALLOWED_ROOT_OPERATORS[: len(matches)]
    ), plan


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a result future for each selected test case, checking every plan, including intermediate writes.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def check_plan_and_write(
        writer: DataFrameWriter, *args, original_write=DataFrameWriter.parquet
    ) -> None:
        assert_scalable(writer._df)
        original_write(writer, *args)

    def run_query(name: str, folder: str):
        result_df = QUERIES[name](spark, folder)
        assert_scalable(result_df)
        return result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        pool = ThreadPoolExecutor(max_workers=5)
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", INPUTS)
def test_query_has_scalable_plans_and_matches_reference_sql(
    request, outcomes, name, tables
):
    actual = outcomes[name, tables].result()
    assert actual.num_rows or tables == "empty_tables"
    if has_sql(QUERIES[name]):
        assert_matches_sql(
            actual, request.getfixturevalue(tables), get_query_sql(QUERIES[name])
        )
