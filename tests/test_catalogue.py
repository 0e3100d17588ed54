"""Check that the documentation lists exactly the available queries and commands."""

import re
from pathlib import Path

from eventworks.cli import COMMANDS
from eventworks.plans import catalogue, sql

ROOT = Path(__file__).parents[1]


def parse_first_table_column(markdown):
    return re.findall(r"^\| `([\w-]+)` \|", markdown, re.MULTILINE)


def test_all_queries_are_documented():
    documented_queries = parse_first_table_column(
        (ROOT / "QUERIES.md").read_text("utf-8").partition("\n## ")[2]
    )
    assert documented_queries == list(catalogue())
    assert set(sql.list_sql_queries()) <= set(documented_queries)


def test_all_commands_are_documented():
    documented_commands = parse_first_table_column(
        (ROOT / "README.md").read_text("utf-8").partition("\n## Specs")[0]
    )
    assert sorted(documented_commands) == sorted(
        command.__name__.replace("_", "-") for command in COMMANDS
    )
