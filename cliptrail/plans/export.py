"""Select a day's posts and export its config and URL list."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from cliptrail.functions.dates import DEFAULT_ZONE, local_date, monday_of
from cliptrail.operators.worklist import filter_due_on, sort_worklist, number_worklist
from cliptrail.plans.workspace import Workspace
from cliptrail.sinks.exports import write_config, write_url_list


class NothingDueError(RuntimeError):
    """Raised when the config has no rows for the day, which indicates an upstream failure."""


def export_folder(workspace: Workspace, day: date) -> str:
    """Return the export path for a day: config/<Monday>/<day>."""
    return workspace.folder(f"config/{monday_of(day)}/{day}")


def export_worklist(
    workspace: Workspace, config: DataFrame, now: datetime, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Export the rows due on the local date of `now` in `zone`, and return them with row numbers.

    A rerun overwrites the day's exports. Raises `NothingDueError` before writing if no rows are due.
    """
    day = local_date(now, zone)
    due_df = filter_due_on(config, day)
    if due_df.isEmpty():
        raise NothingDueError(f"no post is due on {day}")
    worklist = sort_worklist(due_df)
    write_config(worklist, f"{export_folder(workspace, day)}/config")
    write_url_list(worklist, f"{export_folder(workspace, day)}/share_urls")
    return number_worklist(worklist)
