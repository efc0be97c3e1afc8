"""Predefined queries over a feed stored as Parquet tables in one directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a new
directory under ``spark.checkpoint.dir``; to choose the output paths, call the jobs in
:mod:`jamprint.plans` and :mod:`jamprint.streaming`.

The ``sql`` directory has DuckDB equivalents of most queries, which the tests use to verify results.
"""

from importlib import resources

_SQL_DIR = resources.files(__name__) / "sql"


def has_sql(query_name: str) -> bool:
    """Return whether ``query_name`` has a SQL equivalent."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def get_equivalent_sql(query_name: str) -> str:
    """Return the query as a single DuckDB statement over views of the feed tables."""
    return with_shared_ctes((_SQL_DIR / f"{query_name}.sql").read_text("utf-8"))


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs that ``select_sql`` may reference, such as ``lines`` and ``gold``."""
    shared_ctes = (_SQL_DIR / "shared_terms.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{select_sql})"
