"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each ``operators/sql/<report>.sql`` file computes one report straight from the
landed tables (views named ``packets``, ``recording_files``, ...), without the
Spark code paths; tests compare the Spark reports with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    folder = resources.files("daqflow.operators").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
