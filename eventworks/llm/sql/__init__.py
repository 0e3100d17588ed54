"""What the corpus queries return, stated as plain DuckDB SQL with no regard for scale. The tests compare the two.

Each ``<query>.sql`` reads the tables as views of the same names, and takes their ids to be unique.
"""

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
