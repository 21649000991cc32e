"""Load the reference SQL that defines a query's expected result.

Most queries have a deliberately simple reference implementation in DuckDB SQL, in the `sql`
directory next to their code. Tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def read_expected_sql(query: Callable, variant: str = "") -> str | None:
    """Read `sql/<query><variant>.sql` from the query's package, or return None if it is missing."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}{variant}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
