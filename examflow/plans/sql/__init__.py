"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``NAME.sql`` file computes the result of the query of that name over views
named after the tables (``landed_events``, ``event_log``, ...). Tests compare the
Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
