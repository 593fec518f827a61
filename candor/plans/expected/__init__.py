"""SQL stating what each query returns, written for DuckDB over the input tables as views.

These state what each query returns in plain relational terms, independently of the Spark plans,
and serve as test oracles. ``expected_sql(name)`` returns one complete statement: the shared
definitions of ``shared_inputs.sql`` followed by the query's own file.
"""

from __future__ import annotations

from importlib.resources import files

_HERE = files(__name__)


def expected_names() -> list[str]:
    """Names of the queries that have expected-result SQL."""
    return sorted(p.name[:-4] for p in _HERE.iterdir()
                  if p.name.endswith(".sql") and p.name != "shared_inputs.sql")


def expected_sql(name: str) -> str:
    """The complete DuckDB statement for one query."""
    shared = _HERE.joinpath("shared_inputs.sql").read_text()
    body = _HERE.joinpath(f"{name}.sql").read_text()
    return f"{shared}\n{body}"
