"""Entry points that run each job and report on a directory of tables: `query(spark, data_dir)`.

Query parameters are passed as keyword arguments. Queries never modify their input: any writes go to
a new workspace in the cluster's shared directory. Use `cliptrail.plans` or the command line to work
on persistent tables.

The sql/ directory contains equivalent DuckDB queries, which the tests use as an independent check.
"""

import re
from importlib import resources


def load_equivalent_sql(name: str) -> str:
    """Load sql/<name>.sql, recursively inlining each ${other} file reference as a subquery."""
    sql = (
        resources.files(__name__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_equivalent_sql(match[1])})", sql
    )
