"""Reference implementations of the queries in plain DuckDB SQL.

The statements are stored in each package's ``sql`` folder. They favour obvious correctness over
performance and share no code with the Spark jobs; the tests compare the two. They expect the input
tables to be registered as views with the same names.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# The typed views available to every statement, mapped to their source queries.
_TYPED_VIEWS = {
    "records": "select * from raw_places",
    "prior_records": "select * from prior_places",
    "messages": "select distinct * from place_feed",
    "corrections": "select distinct * from place_corrections where change_kind in ('upsert', 'delete')",
    "sites": "select *, null::varchar as category, null::varchar as date from assessed_sites",
}


def has_sql(query: Callable) -> bool:
    """Return whether the query has a reference SQL file. A query outside any package has no ``sql`` folder."""
    return "." in query.__module__ and _sql_file(query).is_file()


def get_query_sql(query: Callable) -> str:
    """Return the query's reference SQL. Surrogate keys and load times are omitted, as their values are unspecified."""
    return with_views(_sql_file(query).read_text())


def with_views(statement: str) -> str:
    """Prepend CTEs for the typed views and for ``cells``, ``heatmap`` and ``trends`` over the records."""
    views = {
        "catalogue": _read_shared_sql("catalogue"),
        **{
            name: f"with source as ({source_sql}),\n{_read_shared_sql('typed_rows')}"
            for name, source_sql in _TYPED_VIEWS.items()
        },
        **{name: _read_shared_sql(name) for name in ("cells", "heatmap", "trends")},
    }
    ctes = ",\n".join(f"{name} as ({view_sql})" for name, view_sql in views.items())
    return f"with {ctes}\nselect * from ({statement})"


def _read_shared_sql(name: str) -> str:
    return (files("geoevents.plans") / "sql" / f"{name}.sql").read_text()


def _sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
