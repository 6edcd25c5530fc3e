"""Queries and whole jobs.  Each query is a function of (spark, tables_dir) returning a DataFrame."""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named after the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
