"""Reference SQL of the reports, for checking them against an independent engine.

Each report with a precise definition has a ``sql/<report>.sql`` file beside
this module: DuckDB SQL over views named after the input tables.  The tests
run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name to its reference SQL text."""
    folder = resources.files("fleetgrowth.plans") / "sql"
    out: dict[str, str] = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
