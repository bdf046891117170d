"""Reference SQL implementations of the queries, for cross-checking results with DuckDB.

Each query's reference SQL is stored next to its code, in ``sql/<function name>.sql``. It is written
for clarity on small data and shares no code with the Spark job. ``shared.sql`` defines the
relations that the statements have in common.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

# The first line of a statement that does not depend on the shared relations or their source tables.
_STANDALONE_MARKER = "-- Stands alone."


def build_duckdb_statement(query: Callable) -> str | None:
    """Build a query's DuckDB statement over a data folder's tables; None if SQL can't express it."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    query_sql = path.read_text()
    return (
        query_sql
        if query_sql.startswith(_STANDALONE_MARKER)
        else with_shared_relations(query_sql)
    )


def with_shared_relations(select_sql: str) -> str:
    """Prepend the shared relations to a ``SELECT`` to make it a standalone statement."""
    shared_sql = Path(__file__).with_name("shared.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{select_sql}\n)"
