"""Run conditional updates and deletes on all physical tables backing a SQL table name."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column

from cliptrail.journal import StageCheckpoints
from cliptrail.plans.workspace import Workspace
from cliptrail.sinks.day_table import describe_update


def update_rows(
    workspace: Workspace,
    table_name: str,
    condition: Column,
    assignments: Mapping[str, Column],
) -> int:
    """Apply `assignments` to rows matching `condition`, and return the affected row count.

    Rerunning an interrupted update completes it without updating any row twice.
    """
    tables = workspace.tables_behind(table_name)
    statement = describe_update(condition, assignments)
    checkpoints = StageCheckpoints(workspace.location(f"journal/updates/{table_name}"))
    affected_count = sum(
        checkpoints.run(
            physical_name,
            partial(table.update, condition, assignments),
            lambda: statement,
        )
        for physical_name, table in tables.items()
    )
    checkpoints.finish()
    return affected_count


def delete_rows(workspace: Workspace, table_name: str, condition: Column) -> int:
    """Delete rows matching `condition`, and return the affected row count."""
    return sum(
        table.delete(condition)
        for table in workspace.tables_behind(table_name).values()
    )
