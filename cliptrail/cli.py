"""Run the jobs that revisit short-video posts and keep weekly tables of their metrics."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail import queries
from cliptrail.functions.dates import DEFAULT_ZONE, local_date, is_in_days
from cliptrail.plans import (
    archive,
    capture,
    imports,
    inventory,
    load,
    mirror,
    repair,
    transform,
)
from cliptrail.plans.daily import run_day, find_interrupted_runs
from cliptrail.plans.export import export_worklist
from cliptrail.plans.search_hits import hit_table, load_hits
from cliptrail.plans.statements import delete_rows, update_rows
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import TABLES
from cliptrail.scratch import materialize
from cliptrail.session import build_session
from cliptrail.sinks.day_table import DEFAULT_NUM_BUCKETS, collect_distinct_dates
from cliptrail.sources.external import ExternalTable
from cliptrail.sources.tables import read_table, run_sql
from cliptrail.sources.transports import (
    LiveImageTransport,
    LivePostTransport,
    PostTransport,
    ReplayImageTransport,
    ReplayPostTransport,
)
from cliptrail.sources.web import Client
from cliptrail.storage import Location
from cliptrail.streaming import episodes, ingest, monitors, revisits
from cliptrail.streaming.feeds import read_feed

Arguments = argparse.Namespace

# Job name -> (entry point, table that defines the input schema, whether the job needs the config).
STREAMING_JOBS = {
    "ingest-captures": (ingest.ingest_captures, "captures", False),
    "maintain-records": (ingest.maintain_records, "captures", True),
    "load-record-files": (ingest.load_arriving_files, "record_files", False),
    "day-progress": (monitors.follow_day_progress, "captures", True),
    "fetch-health": (monitors.follow_fetch_health, "api_responses", False),
    "block-episodes": (episodes.follow_block_episodes, "post_pages", False),
    "revisit-pairs": (revisits.follow_revisits, "post_snapshots", False),
}

OPTIONS = {
    "name": {"help": "a name that the command `list` shows"},
    "job": {"choices": STREAMING_JOBS},
    "statement": {"help": "SQL over the tables; :name marks a parameter"},
    "table": {
        "choices": Workspace.table_names(),
        "metavar": "table",
        "help": "%(choices)s",
    },
    "folder": {"help": "the folder of files to read"},
    "target": {"help": "the folder to write files to"},
    "keys": {"nargs": "+", "help": "JSON keys, spelled as in the files"},
    "--tables": {
        "required": True,
        "help": "a folder of NAME.parquet tables, or a workspace",
    },
    "--workspace": {
        "required": True,
        "help": "the folder for the job's tables and reports",
    },
    "--buckets": {
        "type": int,
        "default": DEFAULT_NUM_BUCKETS,
        "help": "buckets a day in new keyed tables",
    },
    "--into": {
        "type": int,
        "help": "buckets a day (default: by the size of the largest day)",
    },
    "--configs": {"required": True, "help": "the folder of exported configs"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "an instant with UTC offset (default: now)",
    },
    "--zone": {"default": DEFAULT_ZONE, "help": "the time zone whose date is run"},
    "--live": {
        "action": "store_true",
        "help": "use the network instead of the request logs",
    },
    "--detail-url": {
        "help": "with --live: a detail request to model photo requests on"
    },
    "--rate": {
        "type": float,
        "default": Client.requests_per_second,
        "help": "requests a second",
    },
    "--workers": {
        "type": int,
        "default": Client.workers,
        "help": "tasks that share the rate",
    },
    "--wave": {
        "type": int,
        "help": "requests a worker per save (default: by the rate)",
    },
    "--where": {"required": True, "help": "a SQL condition on the table's columns"},
    "--set": {"action": "append", "required": True, "metavar": "COLUMN=SQL"},
    "--prefix": {
        "default": "",
        "help": "list only the names that start with this text",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if any URL stays without a capture",
    },
    "--start-over": {"action": "store_true", "help": "do not resume a stopped run"},
    "--dry-run": {"action": "store_true", "help": "only list the days"},
    "--schema": {
        "help": "columns such as 'id string, plays long' (default: detect them)"
    },
    "--format": {"help": "an outside table's data source, such as orc, jdbc or table"},
    "--option": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": 2,
        "required": True,
        "metavar": "DAY",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "leave out the day folders before this date",
    },
    "--skip-digests": {
        "action": "store_true",
        "help": "do not read files that the mirror had",
    },
    "--table-name": {"default": "exports", "help": "write the table <name>.parquet"},
    "--load": {
        "action": "store_true",
        "help": "then load these days into the weekly tables",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the days instead of appending to them",
    },
    "--interval": {
        "help": "keep running at this pace, such as '1 minute' (default: catch up)"
    },
    "--param": {"action": "append", "default": [], "metavar": "NAME=VALUE"},
    "--output": {
        "help": "write the result as Parquet to this new folder instead of showing it"
    },
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules in `cliptrail.queries`."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, query in inspect.getmembers(
            importlib.import_module(module_info.name), callable
        ):
            if getattr(
                query, "__module__", None
            ) == module_info.name and not name.startswith("_"):
                queries_by_name[name] = query
    return queries_by_name


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Run one day: select the due posts, capture, transform and load them."""
    _run_day(
        _open_workspace(spark, args),
        args,
        args.now or datetime.now(UTC),
        not args.start_over,
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Finish every day whose run was cut short, oldest first."""
    workspace = _open_workspace(spark, args)
    for day, stage in find_interrupted_runs(workspace).items():
        print(f"{day} stopped after its {stage} stage")
        if not args.dry_run:
            _run_day(
                workspace, args, datetime.combine(day, time(12), ZoneInfo(args.zone))
            )


def _import_config(spark: SparkSession, args: Arguments) -> None:
    """Refresh a range of days in the workspace's config from an outside warehouse."""
    if not args.format:
        raise SystemExit("name the warehouse's data source with --format")
    counts = imports.import_config(
        _open_workspace(spark, args), _build_external_table(args), *args.days
    )
    print(f"{counts.total()} visits imported")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the day's config and URL list."""
    workspace = _open_workspace(spark, args)
    now = args.now or datetime.now(UTC)
    export_worklist(workspace, _load_config(workspace, args), now, args.zone)


def _pack(spark: SparkSession, args: Arguments) -> None:
    """Merge day folders with one capture file per post into the capture table."""
    statuses = capture.pack_capture_files(_open_workspace(spark, args), args.folder)
    statuses.groupBy("status").count().show()


def _transform(spark: SparkSession, args: Arguments) -> None:
    """Turn day folders with one capture file per post into flat records."""
    workspace = _open_workspace(spark, args)
    records = transform.transform_folders(workspace, args.folder, args.configs)
    if args.load:
        load.load_snapshots(
            workspace,
            workspace.flat_records.read(collect_distinct_dates(records)),
            replace=True,
        )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load day folders of record files, or a workspace's flat_records, into the weekly tables."""
    load.load_record_files(_open_workspace(spark, args), args.folder, args.replace)


def _load_hits(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of JSON search results, with a typed column for every key."""
    schema = StructType.fromDDL(args.schema) if args.schema else None
    _write_or_show(load_hits(_open_workspace(spark, args), args.folder, schema), args)


def _hits(spark: SparkSession, args: Arguments) -> None:
    """Read some keys of the search results that were loaded without --schema."""
    _write_or_show(hit_table(_open_workspace(spark, args)).read(args.keys), args)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Reload every day that has captures into the weekly tables."""
    workspace = _open_workspace(spark, args)
    load.backfill(
        workspace,
        _load_config(workspace, args),
        _load_input_tables(spark, args).get("captures"),
    )


def _dedupe(spark: SparkSession, args: Arguments) -> None:
    """Remove full-row duplicates from the weekly tables."""
    workspace = _open_workspace(spark, args)
    load.remove_duplicates(workspace, workspace.post_snapshots.read())


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Correct the post ids in the weekly tables, and delete the rows without a URL."""
    repair.repair_ids(_open_workspace(spark, args)).groupBy("action").count().show()


def _requeue(spark: SparkSession, args: Arguments) -> None:
    """Remove unreadable and gated captures, so that the next run requests their posts again."""
    workspace = _open_workspace(spark, args)
    _write_or_show(
        repair.requeue_captures(workspace, _load_config(workspace, args)), args
    )


def _update(spark: SparkSession, args: Arguments) -> None:
    """Change the rows of a workspace's table for which a condition holds."""
    assignments = {
        name.strip(): F.expr(sql)
        for name, sql in _parse_key_value_pairs(args.set).items()
    }
    count = update_rows(
        _open_workspace(spark, args), args.table, F.expr(args.where), assignments
    )
    print(f"{count} rows updated")


def _delete(spark: SparkSession, args: Arguments) -> None:
    """Remove the rows of a workspace's table for which a condition holds."""
    print(
        f"{delete_rows(_open_workspace(spark, args), args.table, F.expr(args.where))} rows deleted"
    )


def _rebucket(spark: SparkSession, args: Arguments) -> None:
    """Divide the days of a keyed table anew, once they have outgrown their buckets."""
    print(
        f"{getattr(_open_workspace(spark, args), args.table).rebucket(args.into)} buckets a day"
    )


def _inventory(spark: SparkSession, args: Arguments) -> None:
    """List a folder tree or store prefix into the workspace's table store_objects."""
    objects = inventory.take_inventory(
        _open_workspace(spark, args), args.folder, args.prefix
    )
    print(f"{objects.count()} objects listed")


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Pack a folder of files of any size into the archive table."""
    archive.pack_files(_open_workspace(spark, args), args.folder)


def _verify(spark: SparkSession, args: Arguments) -> None:
    """Read the archive back and check every file against its digests."""
    _fail_on_errors(
        materialize(archive.verify_files(_open_workspace(spark, args))), args
    )


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Write the archived files out to a folder."""
    _fail_on_errors(
        archive.unpack_files(_open_workspace(spark, args), args.target), args
    )


def _mirror(spark: SparkSession, args: Arguments) -> None:
    """Copy the day folders that a mirror lacks, and finish those that an earlier copy began."""
    since = args.since or mirror.FIRST_FOLDER
    compute_digests = not args.skip_digests
    files = mirror.mirror_folders(
        spark, args.folder, args.target, since, digest_present=compute_digests
    )
    files.groupBy("action").count().show()
    _fail_on_errors(files, args)


def _consolidate(spark: SparkSession, args: Arguments) -> None:
    """Combine Parquet exports whose column types differ into one table of the workspace."""
    df = imports.consolidate_exports(
        _open_workspace(spark, args), args.folder, args.table_name
    )
    print(f"{df.count()} rows as {df.schema.simpleString()}")


def _covers(spark: SparkSession, args: Arguments) -> None:
    """Archive the cover images of the posts in the weekly tables."""
    workspace = _open_workspace(spark, args)
    if args.live:
        transport = LiveImageTransport(_build_client(args))
    else:
        transport = ReplayImageTransport(
            read_table(spark, args.tables, "asset_fetches")
        )
    outcomes = archive.archive_covers(
        workspace, workspace.post_snapshots.read(), transport
    )
    outcomes.groupBy("outcome").count().show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    start_job, table_name, needs_config = STREAMING_JOBS[args.job]
    workspace = _open_workspace(spark, args)
    feed = read_feed(spark, args.folder, TABLES[table_name])
    tables = [_load_config(workspace, args)] if needs_config else []
    start_job(workspace, feed, *tables, args.interval).awaitTermination()


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Store the capture files that arrive below a folder as raw/<Monday>/<day>/<id>.json."""
    workspace = _open_workspace(spark, args)
    streaming_query = ingest.ingest_capture_files(
        workspace, args.folder, args.since, args.interval
    )
    streaming_query.awaitTermination()
    workspace.arrived_files.read().groupBy("status").count().show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query or report."""
    queries_by_name = discover_queries()
    if args.name not in queries_by_name:
        raise SystemExit(f"no query is named {args.name}; see the command `list`")
    _write_or_show(queries_by_name[args.name](spark, args.tables), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Answer a SQL statement. An outside table, given with --format, is named `source`."""
    tables = _load_input_tables(spark, args)
    if args.format:
        tables["source"] = _build_external_table(args).read(spark)
    _write_or_show(
        run_sql(spark, args.statement, _parse_key_value_pairs(args.param), tables), args
    )


_LIVE_OPTIONS = "--live --rate --workers --wave"

COMMANDS = {
    "daily": (
        _daily,
        f"--tables --workspace --now --zone {_LIVE_OPTIONS} --detail-url --strict --start-over",
    ),
    "resume": (
        _resume,
        f"--tables --workspace --zone {_LIVE_OPTIONS} --detail-url --strict --dry-run",
    ),
    "import-config": (_import_config, "--format --option --days --workspace"),
    "export": (_export, "--tables --workspace --now --zone"),
    "pack": (_pack, "folder --workspace"),
    "transform": (_transform, "folder --configs --workspace --load"),
    "load": (_load, "folder --workspace --replace"),
    "load-hits": (_load_hits, "folder --schema --workspace --output"),
    "hits": (_hits, "keys --workspace --output"),
    "backfill": (_backfill, "--tables --workspace"),
    "dedupe": (_dedupe, "--workspace"),
    "repair": (_repair, "--workspace"),
    "requeue": (_requeue, "--tables --workspace --output"),
    "update": (_update, "table --set --where --workspace"),
    "delete": (_delete, "table --where --workspace"),
    "rebucket": (_rebucket, "table --into --workspace"),
    "inventory": (_inventory, "folder --prefix --workspace"),
    "archive": (_archive, "folder --workspace"),
    "verify": (_verify, "--workspace --output"),
    "restore": (_restore, "target --workspace --output"),
    "mirror": (_mirror, "folder target --since --skip-digests --output"),
    "consolidate": (_consolidate, "folder --table-name --workspace"),
    "covers": (_covers, f"--tables --workspace {_LIVE_OPTIONS}"),
    "stream": (_stream, "job folder --tables --workspace --interval"),
    "watch": (_watch, "folder --since --workspace --interval"),
    "query": (_query, "name --tables --output"),
    "sql": (_sql, "statement --tables --param --format --option --output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cliptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="Show the named queries and what each gives.")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options.replace("--workspace", "--workspace --buckets").split():
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:26}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cliptrail").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    handler(build_session(), args)


def _open_workspace(spark: SparkSession, args: Arguments) -> Workspace:
    return Workspace(spark, args.workspace, args.buckets)


def _run_day(
    workspace: Workspace, args: Arguments, now: datetime, resume: bool = True
) -> None:
    config = _load_config(workspace, args)
    prior_captures = _load_input_tables(workspace.spark, args).get("captures")
    transport = _build_post_transport(workspace, local_date(now, args.zone), args)
    print(
        run_day(
            workspace,
            config,
            transport,
            now,
            args.zone,
            prior_captures,
            args.strict,
            resume,
        )
    )


def _load_config(workspace: Workspace, args: Arguments) -> DataFrame:
    """Load the job config, preferring days imported into the workspace over the input table."""
    imported_config = workspace.job_config
    if not (days := imported_config.days()):
        return read_table(workspace.spark, args.tables, "job_config")
    if (
        input_config := _load_input_tables(workspace.spark, args).get("job_config")
    ) is None:
        return imported_config.read()
    return imported_config.read().union(
        input_config.filter(~is_in_days(imported_config.day, days))
    )


def _build_external_table(args: Arguments) -> ExternalTable:
    return ExternalTable(args.format, _parse_key_value_pairs(args.option))


def _parse_key_value_pairs(texts: Sequence[str]) -> dict[str, str]:
    return dict(text.split("=", 1) for text in texts)


def _load_input_tables(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    entry_names = {entry.name for entry in Location(spark, args.tables).children()}
    parquet_tables = {
        name: read_table(spark, args.tables, name)
        for name in TABLES
        if f"{name}.parquet" in entry_names
    }
    return Workspace(spark, args.tables).views() | parquet_tables


def _build_post_transport(
    workspace: Workspace, day: date, args: Arguments
) -> PostTransport:
    if not args.live:
        pages = read_table(workspace.spark, args.tables, "post_pages")
        return ReplayPostTransport(
            pages, read_table(workspace.spark, args.tables, "api_responses"), day
        )
    if not args.detail_url:
        raise SystemExit("--live needs --detail-url")
    return LivePostTransport(
        _build_client(args),
        args.detail_url,
        workspace.post_pages,
        workspace.api_responses,
    )


def _build_client(args: Arguments) -> Client:
    return Client(
        requests_per_second=args.rate, workers=args.workers, wave_requests=args.wave
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _fail_on_errors(files: DataFrame, args: Arguments) -> None:
    """Write the file report if --output is set, and exit non-zero if any file has an `error`."""
    if args.output:
        files.write.parquet(args.output)
    failed_files = files.filter(F.isnotnull("error"))
    if count := failed_files.count():
        failed_files.show(truncate=False)
        raise SystemExit(f"{count} files failed")
