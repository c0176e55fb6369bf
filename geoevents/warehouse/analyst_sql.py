"""SQL access for analysts."""

import threading
from collections.abc import Mapping
from weakref import WeakKeyDictionary

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from geoevents.sources.store import Snapshot
from geoevents.warehouse.staging import with_staging

# Pre-aggregate the facts before joining to locations, so a hot location key doesn't skew the join.
EVENTS_BY_AUTHORITY_AND_WEEKDAY = """
    with facts as (
        select /*+ broadcast(dim_date) */
            category_id, quarter, day_of_week, location_id,
            count(*) as events, min(full_date) as first_date, max(full_date) as last_date
        from fct_events
        join dim_date using (date_id)
        group by all
    )
    select
        source_authority,
        quarter,
        day_of_week,
        sum(events) as event_count,
        count(distinct geo_hash) as region_count,
        min(first_date) as first_date,
        max(last_date) as last_date
    from facts
    join dim_category using (category_id)
    left join dim_location using (location_id)
    group by all
"""

DATE_PARSE_FAILURES_SQL = """
    with
    staged as (select category, count(*) as staged_rows, count_if(date != '') as dates_given from stg group by all),
    facts as (select category_id, count(*) as fact_rows, count(date_id) as dated from fct_events group by all),
    named as (select category_name, fact_rows, dated from facts left join dim_category using (category_id))
    select category_name, staged_rows, fact_rows, dates_given, dates_given - dated as dates_lost
    from staged
    join named on category <=> category_name
"""

# Temp views are session-scoped, so only one statement at a time may register its views and resolve against them.
_TEMP_VIEW_LOCK = threading.Lock()
_registered_views: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


class NotReadOnly(ValueError):
    """Raised when a statement is not a query, SHOW, DESCRIBE or EXPLAIN."""


def run_sql(
    warehouse: Snapshot, statement: str, parameters: dict | None = None
) -> DataFrame:
    """Run a read-only statement against the warehouse tables and staging view, with column descriptions attached.

    ``:name`` placeholders are bound from ``parameters``. Statements that would modify state are rejected
    before execution. This guards against mistakes but is not a substitute for access control.
    """
    comments = warehouse.marks.get("column_descriptions", {})
    tables = {
        name: table.select(
            *(
                col(c).alias(c, metadata={"comment": comments.get(c, "")})
                for c in table.columns
            )
        )
        for name, table in with_staging(warehouse).items()
    }
    return run_on_views(warehouse.spark, tables, statement, parameters)


def run_on_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: dict | None = None,
) -> DataFrame:
    """Register the tables as temp views, replacing all views from earlier calls, and run a read-only statement."""
    _require_read_only(spark, statement)
    with _TEMP_VIEW_LOCK:
        for stale_view in _registered_views.get(spark, set()) - tables.keys():
            spark.catalog.dropTempView(stale_view)
        _registered_views[spark] = set(tables)
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return spark.sql(statement, args=parameters)


def _require_read_only(spark: SparkSession, statement: str) -> None:
    """Parse the statement without executing it, and raise unless it is a query, SHOW, DESCRIBE or EXPLAIN."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    if (
        not parser.parsePlan(statement)
        .nodeName()
        .startswith(("Show", "Describe", "Explain"))
    ):
        try:
            # The query grammar rejects trailing semicolons. Any others in a single statement are in strings or comments.
            parser.parseQuery(statement.replace(";", " "))
        except ParseException:
            raise NotReadOnly(f"not a read-only statement: {statement}") from None
