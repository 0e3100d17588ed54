"""Reference implementations of the queries in plain DuckDB SQL, not tuned for scale. Tests compare the results.

Each ``<query>.sql`` reads the recorded tables as views of the same names. ``${name}`` expands to the subquery in
``shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def list_sql_queries() -> list[str]:
    names = (entry.name for entry in resources.files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_sql(name: str) -> str:
    template = resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(f'shared/{match[1]}')})", template
    )
