"""Copy missing day folders from a source to a mirror, across any storage backends."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions import paths
from cliptrail.functions.binding import first_match
from cliptrail.journal import Backlog
from cliptrail.operators.joins import join_skewed
from cliptrail.schemas import LONG, TEXT, build_schema
from cliptrail.scratch import materialize
from cliptrail.sources.listing import list_store
from cliptrail.storage import Location
from cliptrail.stores.connection import Digest, write_file_atomically
from cliptrail.stores.tasks import RowIterator, Store, deal_by_size, map_partitions

log = logging.getLogger(__name__)

FIRST_FOLDER = "2023-10-01"
# Day folders use the layout <area>/<Monday>/<day>/.
FOLDER_DEPTH = 3

_STAGING_FOLDER = "_staged"
_REPORT_SCHEMA = build_schema(
    path=TEXT, folder=TEXT, action=TEXT, length=LONG, sha256=TEXT, error=TEXT
)


def mirror_folders(
    spark: SparkSession,
    source: str,
    mirror: str,
    since: date | str = FIRST_FOLDER,
    depth: int = FOLDER_DEPTH,
    digest_present: bool = True,
) -> DataFrame:
    """Copy folders at `depth` that are missing from the mirror and named `since` or later.

    Existing folders are skipped, even if another writer left them incomplete. Folders started by
    this job are journaled in the mirror first, so the next run completes them after an interruption
    or a failed copy. Files are streamed, published only once verified, and never overwritten.

    Returns every source file with its `folder` and `action`: copied, present or left. `length` and
    `sha256` describe the mirrored file, and `error` explains any copy or read failure. If
    `digest_present` is false, files already in the mirror are not read.
    """
    origin = Store.at(spark, source)
    target = Store.at(spark, mirror)
    if origin.holds(target) or target.holds(origin):
        raise ValueError("the source and the mirror must not contain one another")
    path = F.col("path")
    folder = paths.leading_folders(path, depth).alias("folder")
    source_files = (
        list_store(spark, source).filter(~paths.is_marker(path)).select("*", folder)
    )
    Location(spark, mirror).make_folder()
    mirror_files = list_store(spark, mirror)

    backlog = Backlog(
        Location(spark, mirror) / _STAGING_FOLDER, build_schema(folder=TEXT)
    )
    is_recent = F.concat(paths.segment(F.col("folder"), depth), F.lit("/")) >= str(
        since
    )
    missing_folders = source_files.filter(is_recent).select("folder").distinct()
    missing_folders = missing_folders.join(
        mirror_files.select(folder).distinct(), "folder", "left_anti"
    )
    folders_to_copy = materialize(
        missing_folders.union(backlog.unfinished()).distinct()
    )
    copy_plan = materialize(_plan(source_files, mirror_files, folders_to_copy))
    should_read = F.col("action").isin(
        ["copied", "present"] if digest_present else ["copied"]
    )

    def execute_plan(drafts: str | None) -> DataFrame:
        copy_partition = partial(
            _copy_files, origin=origin, target=target, drafts=drafts
        )
        return materialize(
            map_partitions(
                deal_by_size(copy_plan.filter(should_read)),
                copy_partition,
                _REPORT_SCHEMA,
            )
        )

    if folders_to_copy.isEmpty():
        results = execute_plan(None)
    else:
        with backlog.working_on(folders_to_copy) as entry:
            results = execute_plan(f"{_STAGING_FOLDER}/{entry.name}/drafts")
            failed_files = results.filter(F.col("action") == "left")
            if failed_count := failed_files.count():
                log.warning(
                    "%d files could not be copied; the next run tries them again",
                    failed_count,
                )
                backlog.add(failed_files.select("folder").distinct())
    skipped_files = copy_plan.filter(~should_read).selectExpr(
        "path", "folder", "action", "held AS length"
    )
    return results.unionByName(skipped_files, allowMissingColumns=True)


def _plan(files: DataFrame, held: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add each source file's `action` and a `held` column with its size in the mirror, if any."""
    joined_df = files.join(
        held.select("path", F.col("length").alias("held")), "path", "left"
    )
    action = first_match(
        [(F.isnotnull("held"), "present"), (F.col("wanted"), "copied")], "left"
    )
    flagged_df = join_skewed(
        joined_df, wanted.withColumn("wanted", F.lit(True)), ["folder"], "left"
    )
    return flagged_df.withColumn("action", action).drop("wanted")


def _copy_files(
    planned: RowIterator, origin: Store, target: Store, drafts: str | None
) -> RowIterator:
    with origin.connect() as source, target.connect() as mirror:
        for file in planned:
            path, is_new = file["path"], file["action"] == "copied"
            try:
                if is_new:
                    digest = write_file_atomically(
                        mirror, path, source.read(path), drafts, file["modified_at"]
                    )
                else:
                    digest = Digest(mirror.read(path))
            except OSError as error:
                action = "left" if is_new else "present"
                yield file | {"action": action, "length": None, "error": str(error)}
            else:
                yield file | digest.cells()
