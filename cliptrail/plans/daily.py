"""Run the daily pipeline end to end: select, capture, transform and load."""

import logging
from dataclasses import astuple, dataclass, fields
from datetime import date, datetime
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.blobs import row_hash
from cliptrail.functions.dates import DEFAULT_ZONE, local_date
from cliptrail.journal import StageCheckpoints
from cliptrail.operators.frames import create_literal_df
from cliptrail.operators.worklist import filter_due_on
from cliptrail.plans.capture import capture_posts, read_stored_captures
from cliptrail.plans.export import export_worklist
from cliptrail.plans.transform import store_records
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import DATE, LONG, POST_SNAPSHOTS, build_schema
from cliptrail.sources.transports import PostTransport

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DayCounts:
    """Row counts for each stage of a run. The four URL state fields count distinct URLs."""

    run_date: date
    due: int
    already_stored: int
    captured: int
    invalid: int
    failed: int
    quarantined: int
    records: int
    loaded: int


def run_day(
    workspace: Workspace,
    config: DataFrame,
    transport: PostTransport,
    now: datetime,
    zone: str = DEFAULT_ZONE,
    external_captures: DataFrame | None = None,
    strict: bool = False,
    resume: bool = True,
) -> DayCounts:
    """Run the pipeline for the local date of `now` in `zone`, raising on the first stage failure.

    The run date is fixed at the start, even if the run crosses midnight. An interrupted run resumes
    at the failed stage, or at the first stage whose config or captures have changed, and returns
    the same counts as an uninterrupted run. It starts over if the previous run completed or
    `resume` is false. Stored captures are never refetched, and the load overwrites the day's rows.
    """
    day = local_date(now, zone)
    due_df = filter_due_on(config, day)
    checkpoints = StageCheckpoints(workspace.location(f"journal/runs/{day}"), resume)

    def read_captures() -> DataFrame:
        return read_stored_captures(workspace, external_captures, [day])

    get_config_fingerprint = cache(lambda: _state(due_df))
    get_capture_fingerprint = cache(lambda: _state(read_captures()))

    def run_export() -> None:
        export_worklist(workspace, due_df, now, zone)

    def run_capture() -> dict[str, int]:
        url_states = capture_posts(
            workspace, due_df, transport, external_captures, strict=strict, days=[day]
        )
        get_capture_fingerprint.cache_clear()
        return dict(url_states.groupBy("state").count().collect())

    def run_transform() -> None:
        store_records(workspace, read_captures(), due_df, [day], only_changes=True)

    checkpoints.run("export", run_export, get_config_fingerprint)
    url_counts = checkpoints.run(
        "capture", run_capture, lambda: [strict, get_capture_fingerprint()]
    )
    checkpoints.run("transform", run_transform, get_capture_fingerprint)
    records = workspace.records.read([day]).select(*POST_SNAPSHOTS.names)
    workspace.post_snapshots.replace_days(records.distinct(), [day])
    counts = _report(
        workspace, day, {"due": get_config_fingerprint()["rows"], **url_counts}
    )
    checkpoints.finish()
    return counts


def find_interrupted_runs(workspace: Workspace) -> dict[date, str]:
    """Map the date of each interrupted run to its last completed stage, oldest first.

    Runs for later dates do not affect them. Runs with no completed stage are excluded.
    """
    runs = workspace.location("journal/runs").children()
    stages_by_day = {
        date.fromisoformat(run.name): StageCheckpoints(run).finished_before
        for run in runs
    }
    return {day: completed[-1] for day, completed in stages_by_day.items() if completed}


def _state(rows: DataFrame) -> dict[str, int]:
    """Fingerprint a DataFrame with its row count and an order-independent checksum."""
    checksum_expr = F.sum(row_hash(rows.columns).cast("decimal(28)"))
    row_count, checksum = rows.agg(F.count("*"), checksum_expr).first()
    return {"rows": row_count, "checksum": int(checksum or 0)}


def _report(workspace: Workspace, day: date, stage_counts: dict[str, int]) -> DayCounts:
    tables = {
        "quarantined": workspace.quarantine,
        "records": workspace.records,
        "loaded": workspace.post_snapshots,
    }
    label_dfs = (
        table.read([day]).select(F.lit(name).alias("name"))
        for name, table in tables.items()
    )
    totals = dict(reduce(DataFrame.union, label_dfs).groupBy("name").count().collect())
    totals |= stage_counts | {"already_stored": stage_counts.get("stored", 0)}
    counts = DayCounts(
        day, *(totals.get(field.name, 0) for field in fields(DayCounts)[1:])
    )
    report_schema = build_schema(
        **{f.name: DATE if f.type is date else LONG for f in fields(DayCounts)}
    )
    workspace.report(
        f"runs/{day}",
        create_literal_df(workspace.spark, report_schema, [astuple(counts)]),
    )
    log.info("%s", counts)
    return counts
