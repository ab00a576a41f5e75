"""Reference SQL (DuckDB dialect) for reports whose result plain SQL can state.

Each ``.sql`` file sits beside the report code in ``coverlens/plans/sql/`` and is named
after the report it computes. The tests run it over the same tables (registered as
views under their table names) and compare with the Spark result. A report name in braces
stands for that report's own SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL text."""
    folder = resources.files("coverlens.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return {name: re.sub(r"\{([a-z_]+)\}", lambda m: f"({out[m[1]]})", sql) for name, sql in out.items()}
