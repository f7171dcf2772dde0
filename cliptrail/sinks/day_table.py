"""A partitioned table: <path>/week_table=<yyyyMMdd>/<day column>=<day>/[bucket=<number>/]."""

import itertools
import json
import secrets
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptrail.functions.dates import monday_of, is_in_days, week_table
from cliptrail.operators.frames import project, create_literal_df
from cliptrail.schemas import INT, build_schema
from cliptrail.scratch import MAX_BROADCAST_BYTES, materialize_measuring, total_bytes
from cliptrail.sinks.formats import get_format_options
from cliptrail.storage import Location, StagingFolder

Days = Collection[date | None]
# (day, bucket) pairs. An unbucketed table uses bucket 0 and has no bucket directories.
Partitions = set[tuple[date | None, int]]

DEFAULT_NUM_BUCKETS = 8
TARGET_BUCKET_BYTES = 256 << 20

_WEEK, _BUCKET = "week_table", "bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_dates(
    rows: DataFrame, column: str = "scrape_date"
) -> set[date | None]:
    """Collect a column's distinct dates to the driver, which is safe at their low cardinality."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def compute_bucket_count(
    day_bytes: int, bucket_bytes: int = TARGET_BUCKET_BYTES
) -> int:
    """Return the number of buckets needed for a day partition of `day_bytes` on disk."""
    return day_bytes // bucket_bytes + 1


def describe_update(where: Column, assignments: Mapping[str, Column]) -> str:
    """Return a string that identifies an update, used to detect retries."""
    return f"SET {sorted((name, str(value)) for name, value in assignments.items())} WHERE {where}"


@dataclass
class PendingChanges:
    """Updates and deletes buffered in a `DayTable.rewriting` block."""

    candidates: DataFrame
    # Affected row counts per statement, for an interrupted change and for the current one.
    resumed: Mapping[str, int]
    affected: dict[str, int] = field(default_factory=dict)
    steps: list[Callable[[DataFrame], DataFrame]] = field(default_factory=list)
    partitions: Partitions = field(default_factory=set)
    moves: bool = False

    def add(
        self, step: Callable[[DataFrame], DataFrame], partitions: Partitions
    ) -> None:
        self.steps.append(step)
        self.partitions |= partitions
        self.candidates = step(self.candidates)


@dataclass(frozen=True)
class DayTable:
    """A single-writer, date-partitioned table stored as plain files that any engine can read.

    A change overwrites the affected partitions. With `bucket_by`, each day is hash-bucketed on
    those columns, so replacing a row rewrites only its bucket. The number of `buckets` is fixed on
    the first write and can only be changed by `rebucket`.

    Spark does not overwrite multiple partitions atomically, so a failure could leave a mix of old
    and new data. Changes to existing rows are therefore fully staged under <path>/_staged first.
    Once staged, a change is committed: it is visible to `read`, and if it is interrupted, the next
    write finishes applying it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str = "scrape_date"
    format: str = "parquet"
    bucket_by: Sequence[str] = ()
    buckets: int = DEFAULT_NUM_BUCKETS

    def days(self) -> set[date | None]:
        """Return the dates of all partitions, including those that are now empty."""
        prefix = f"{self.day}="
        unapplied = self._stopped_change()
        folders = [
            day for week in self._root.children(_WEEK) for day in week.children(prefix)
        ]
        stored_days = {
            _parse_partition_date(folder.name.removeprefix(prefix))
            for folder in folders
        }
        return (
            stored_days | _get_partition_dates(unapplied.partitions)
            if unapplied
            else stored_days
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table. If `days` is given, list and scan only those partitions."""
        return self._read_with_buckets(days).drop(_BUCKET)

    def append(self, rows: DataFrame, days: Days | None = None) -> None:
        """Append rows to their partitions. Passing a single date in `days` can avoid a shuffle."""
        self.finish_stopped_change()
        # A unique attempt ID stops this job from committing files left behind by a killed job.
        options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
        self._writer(self._dealt(rows, days)).options(**options).mode("append").save(
            self.path
        )

    def append_new(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        days: Days | None = None,
        nulls: bool = True,
        candidates: DataFrame | None = None,
    ) -> None:
        """Append rows whose `keys` are not yet in their day partition, using null-safe equality.

        Pass the input's `days`, if known, to avoid a scan. If keys and days are never null, set
        `nulls=False` to avoid reshuffling input already partitioned by them. `candidates` avoids
        shuffling entire days, and must include every existing row whose keys match a new row.
        """
        days = collect_distinct_dates(rows, self.day) if days is None else days
        candidates = self.read(days) if candidates is None else candidates
        stored_df = candidates.alias("stored")
        eq_op = "<=>" if nulls else "="
        join_condition = " AND ".join(
            f"new.`{key}` {eq_op} stored.`{key}`" for key in (self.day, *keys)
        )
        self.append(
            rows.alias("new").join(stored_df, F.expr(join_condition), "left_anti"), days
        )

    def overwrite_days(self, rows: DataFrame) -> None:
        """Overwrite the day partitions present in `rows`. The input must be reproducible on retry."""
        if self.bucket_by:
            self.replace_days(rows, collect_distinct_dates(rows, self.day))
        else:
            self.finish_stopped_change()
            self._overwrite(self._dealt(rows))

    def replace_days(self, rows: DataFrame, days: Days) -> None:
        """Replace the entire contents of `days` with `rows`, which may be derived from this table.

        A row outside `days` fails the write, because it would overwrite that day's existing data.
        """
        self.finish_stopped_change()
        out_of_range_error = F.raise_error(
            "a row lies outside the days that are being replaced"
        )
        validated_day = F.when(is_in_days(self.day, days), F.col(self.day)).otherwise(
            out_of_range_error
        )
        rows = rows.withColumn(self.day, validated_day)
        if self.days().isdisjoint(days):
            self._overwrite(self._dealt(rows, days))
        else:
            self._stage_and_apply(rows, self._all_of(days))

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        search_days: Days | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Merge rows into the table, rewriting only the affected day partitions.

        `merge_fn` reduces the union of those days' existing rows and the new rows to one row per
        key. If known, pass `search_days` and the rows `replacing` existing ones to narrow the scan.
        """
        days = collect_distinct_dates(rows, self.day)
        if self.day not in keys:
            _, matched_partitions = self._find(
                rows if replacing is None else replacing, keys, search_days
            )
            days |= _get_partition_dates(matched_partitions)
        self.replace_days(
            merge_fn(self.read(days).union(project(rows, self.schema))), days
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        days: Days | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Insert `rows` and remove existing rows with the same keys, or the keys in `replacing`.

        Only partitions with matching keys are rewritten; pass `days`, if known, to narrow the scan.
        Other partitions are appended to first, so a failure never loses a key. It can leave a
        duplicate until the upsert is retried, but only if the key moves to another day.
        """
        self.finish_stopped_change()
        keys_df, matched_partitions = self._find(
            rows if replacing is None else replacing, keys, days
        )
        rows = self._with_buckets(project(rows, self.schema))
        in_matched_partition = self._within(matched_partitions)
        if days is None or matched_partitions != self._all_of(days):
            self.append(rows.filter(~in_matched_partition), days)
        if matched_partitions:
            unchanged_df = self._without(keys_df, matched_partitions)
            self._stage_and_apply(
                unchanged_df.unionByName(rows.filter(in_matched_partition)),
                matched_partitions,
            )

    def delete_keys(
        self, rows: DataFrame, keys: Sequence[str], days: Days | None = None
    ) -> None:
        """Delete existing rows that match `rows` on `keys`, optionally limited to `days`."""
        self.finish_stopped_change()
        keys_df, matched_partitions = self._find(rows, keys, days)
        if matched_partitions:
            self._stage_and_apply(
                self._without(keys_df, matched_partitions), matched_partitions
            )

    def update(
        self,
        where: Column,
        assignments: Mapping[str, Column],
        pending: PendingChanges | None = None,
    ) -> int:
        """Update the rows matching `where` and return the affected row count.

        Retrying an interrupted update completes it without applying it twice.
        """
        if unknown_columns := set(assignments) - set(self.schema.names):
            raise ValueError(f"no such columns: {sorted(unknown_columns)}")
        if pending is None:
            with self.rewriting() as pending:
                return self.update(where, assignments, pending)
        statement = describe_update(where, assignments)
        if statement in pending.resumed:
            pending.affected[statement] = pending.resumed[statement]
            return pending.affected[statement]
        updates = {
            name: F.when(where, value.cast(self.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
        matched_df = pending.candidates.filter(where)
        if partition_counts := self._count(
            matched_df, self._place(), self._place(**updates)
        ):
            pending.add(lambda rows: rows.withColumns(updates), set(partition_counts))
            pending.moves |= not updates.keys().isdisjoint([self.day, *self.bucket_by])
            pending.affected[statement] = partition_counts.total() // 2
        return partition_counts.total() // 2

    def delete(self, where: Column, pending: PendingChanges | None = None) -> int:
        """Delete the rows matching `where` and return the affected row count."""
        if pending is None:
            self.finish_stopped_change()
            with self.rewriting() as pending:
                return self.delete(where, pending)
        statement = f"DELETE WHERE {where}"
        if partition_counts := self._count(
            pending.candidates.filter(where), self._place()
        ):
            pending.add(
                lambda rows: rows.filter(~where.eqNullSafe(True)), set(partition_counts)
            )
        pending.affected[statement] = (
            pending.resumed.get(statement, 0) + partition_counts.total()
        )
        return pending.affected[statement]

    @contextmanager
    def rewriting(
        self, candidates: DataFrame | None = None
    ) -> Iterator[PendingChanges]:
        """Yield a buffer to pass to `update` and `delete`, and commit it as one change on exit.

        Each statement sees the effects of earlier ones, and retrying an interrupted block returns
        the same counts. `candidates` avoids a full table scan. It must be materialized and include
        every row the statements match, with the day, the bucket key and all referenced columns.
        """
        unapplied = self._stopped_change()
        self.finish_stopped_change()
        candidates = self.read() if candidates is None else candidates
        pending = PendingChanges(candidates, unapplied.affected if unapplied else {})
        yield pending
        if pending.partitions:
            rows = self._read_partitions(pending.partitions)
            for step in pending.steps:
                rows = step(rows)
            self._stage_and_apply(
                rows, pending.partitions, pending.moves, pending.affected
            )

    def rebucket(
        self, buckets: int | None = None, bucket_bytes: int = TARGET_BUCKET_BYTES
    ) -> int:
        """Rewrite every day partition with a new bucket count, and return the resulting count.

        If `buckets` is omitted, rewrite only if the largest day needs at least twice the current
        count. After a failure, all rows remain available under either the old or the new count.
        """
        self.finish_stopped_change()
        current_buckets = self._bucket_count()
        days = self.days()
        if not current_buckets or buckets is not None and buckets < 1:
            raise ValueError(
                "only a table with buckets can be divided anew, into one or more"
            )
        if buckets is None:
            max_day_bytes = max((self._folder(day).size() for day in days), default=0)
            required_buckets = compute_bucket_count(max_day_bytes, bucket_bytes)
            buckets = (
                required_buckets
                if required_buckets >= 2 * current_buckets
                else current_buckets
            )
        if buckets != current_buckets:
            staging_dir = StagingFolder.inside(self._root / "_staged")
            change = _Change(
                staging_dir,
                set(itertools.product(days, range(max(current_buckets, buckets)))),
            )
            change.save(self.read())
            self._bucket_note(len(self._bucket_notes())).write_note(str(buckets))
            self._apply(change)
            staging_dir.discard()
        return buckets

    def finish_stopped_change(self) -> None:
        """Finish applying any interrupted change, so the data files match what `read` returns."""
        if unapplied := self._stopped_change():
            self._apply(unapplied)

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _bucket_note(self, version: int) -> Location:
        return self._root / (f"_buckets.{version}" if version else "_buckets")

    def _bucket_notes(self) -> list[Location]:
        """List the bucket count metadata files in version order. The last one is current."""
        return [
            *itertools.takewhile(
                Location.exists, map(self._bucket_note, itertools.count())
            )
        ]

    def _bucket_count(self) -> int:
        """Return the buckets per day, or 0 if the table is unbucketed or was created that way."""
        if not self.bucket_by:
            return 0
        if metadata_files := self._bucket_notes():
            return int(metadata_files[-1].read_note())
        return 0 if self._root.children(_WEEK) else self.buckets

    def _bucket(self, **updates: Column) -> Column:
        """Return an expression for a row's bucket ID after applying any column `updates`."""
        if not (num_buckets := self._bucket_count()):
            return F.lit(0)
        key_columns = [
            updates.get(n, F.col(n)).cast(self.schema[n].dataType)
            for n in self.bucket_by
        ]
        return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets)).cast(INT)

    def _place(self, **updates: Column) -> Column:
        day = updates.get(self.day, F.col(self.day))
        return F.struct(day.alias("day"), self._bucket(**updates).alias(_BUCKET))

    def _with_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_BUCKET, self._bucket())

    def _all_of(self, days: Days) -> Partitions:
        return set(itertools.product(days, range(self._bucket_count() or 1)))

    def _within(self, partitions: Partitions) -> Column:
        """Return a never-null predicate for rows in `partitions`. Requires the bucket column."""
        literals = ", ".join(
            f"'{day}/{n}'" if day else f"'{n}'" for day, n in partitions
        )
        partition_expr = f"concat_ws('/', `{self.day}`, {_BUCKET})"
        return F.expr(f"{partition_expr} IN ({literals})" if partitions else "false")

    def _folder(self, day: date | None) -> Location:
        week = monday_of(day).isoformat().replace("-", "") if day else _NULL_PARTITION
        return self._root / f"{_WEEK}={week}/{self.day}={day or _NULL_PARTITION}"

    def _read_with_buckets(self, days: Days | None) -> DataFrame:
        bucketed_schema = build_schema(self.schema, **{_BUCKET: INT})
        folders = [self._root] if days is None else map(self._folder, days)
        if paths := [folder.path for folder in folders if folder.exists()]:
            reader = self.spark.read.options(
                basePath=self.path, **get_format_options(self.format)
            )
            rows = reader.load(paths, self.format, self.schema)
            bucket = F.col(_BUCKET).cast(INT) if _BUCKET in rows.columns else F.lit(0)
            rows = project(rows.withColumn(_BUCKET, bucket), bucketed_schema)
        else:
            rows = create_literal_df(self.spark, bucketed_schema)
        if unapplied := self._stopped_change():
            staged_df = self._with_buckets(unapplied.rows(self.schema))
            rows = rows.filter(~self._within(unapplied.partitions)).union(staged_df)
        return rows if days is None else rows.filter(is_in_days(self.day, days))

    def _read_partitions(self, partitions: Partitions) -> DataFrame:
        return self._read_with_buckets(_get_partition_dates(partitions)).filter(
            self._within(partitions)
        )

    def _count(self, rows: DataFrame, *partition_exprs: Column) -> Counter:
        """Count rows per partition, counting each row once for each of `partition_exprs`."""
        counts_df = (
            rows.select(F.inline(F.array(*partition_exprs)))
            .groupBy("day", _BUCKET)
            .count()
        )
        return Counter(
            {(day, bucket): count for day, bucket, count in counts_df.collect()}
        )

    def _find(
        self, rows: DataFrame, keys: Sequence[str], days: Days | None = None
    ) -> tuple[DataFrame, Partitions]:
        """Return the join keys of `rows` and the partitions that contain any of those keys."""
        days = self.days() if days is None else self.days().intersection(days)
        if not days:
            return rows.select(*keys), set()
        # If the join keys include all bucket columns, prune the scan to the matching buckets.
        bucket = (
            self._bucket() if {*self.bucket_by} <= {*keys} else F.lit(None).cast(INT)
        )
        keys_df, (size_bytes, bucket_ids) = materialize_measuring(
            rows.select(*keys), total_bytes(), F.collect_set(bucket)
        )
        keys_df = (
            F.broadcast(keys_df)
            if (size_bytes or 0) <= MAX_BROADCAST_BYTES
            else keys_df
        )
        stored_df = self._read_with_buckets(days)
        stored_df = (
            stored_df.filter(F.col(_BUCKET).isin(bucket_ids))
            if bucket_ids
            else stored_df
        )
        partitions_df = (
            stored_df.join(keys_df, list(keys), "left_semi")
            .select(self.day, _BUCKET)
            .distinct()
        )
        return keys_df, set(map(tuple, partitions_df.collect()))

    def _without(self, keys: DataFrame, partitions: Partitions) -> DataFrame:
        return self._read_partitions(partitions).join(keys, keys.columns, "left_anti")

    def _dealt(self, rows: DataFrame, days: Days | None = None) -> DataFrame:
        """Rebalance rows so small partitions are written as one file and large ones as several."""
        if self._bucket_count():
            return self._with_buckets(rows).hint("rebalance", self.day, _BUCKET)
        return (
            rows.hint("rebalance", self.day) if days is None or len(days) > 1 else rows
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = project(rows, self.schema).withColumn(_WEEK, week_table(F.col(self.day)))
        partition_columns = [_WEEK, self.day]
        if self._bucket_count():
            if not self._bucket_note(0).exists():
                self._bucket_note(0).write_note(str(self.buckets))
            rows = self._with_buckets(rows)
            partition_columns = [*partition_columns, _BUCKET]
        writer = rows.write.format(self.format).options(
            **get_format_options(self.format)
        )
        return writer.partitionBy(partition_columns)

    def _overwrite(self, rows: DataFrame) -> None:
        self._writer(rows).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _stage_and_apply(
        self,
        rows: DataFrame,
        partitions: Partitions,
        needs_shuffle: bool = True,
        affected: Mapping[str, int] | None = None,
    ) -> None:
        staging_dir = StagingFolder.inside(self._root / "_staged")
        change = _Change(staging_dir, partitions, affected or {})
        change.save(project(rows, self.schema))
        self._apply(change, needs_shuffle)
        staging_dir.discard()

    def _apply(self, change: "_Change", needs_shuffle: bool = True) -> None:
        """Copy a staged change into the table, rebalancing its rows only if `needs_shuffle`."""
        rows = change.rows(self.schema)
        if needs_shuffle:
            self._overwrite(self._dealt(rows, _get_partition_dates(change.partitions)))
            written_partitions = set(self._count(rows, self._place()))
        else:
            # Without a shuffle, adaptive execution cannot drop the observation from the plan.
            observation = Observation()
            day = F.col(self.day).cast("string")
            partition_expr = F.struct(
                F.coalesce(day, F.lit(_NULL_PARTITION)), self._bucket()
            )
            self._overwrite(
                rows.observe(observation, F.collect_set(partition_expr).alias("places"))
            )
            written_partitions = {
                (_parse_partition_date(label), bucket)
                for label, bucket in observation.get["places"]
            }
        self._empty(change.partitions - written_partitions)
        change.mark_applied()

    def _empty(self, partitions: Partitions) -> None:
        num_buckets = self._bucket_count()
        for day, bucket in partitions:
            folder = (
                self._folder(day) / f"{_BUCKET}={bucket}"
                if num_buckets
                else self._folder(day)
            )
            if folder.exists():
                empty_df = create_literal_df(self.spark, self.schema).drop(self.day)
                empty_df.write.save(folder.path, self.format, "overwrite")

    def _stopped_change(self) -> "_Change | None":
        changes = map(_Change.unapplied, (self._root / "_staged").children())
        return next(filter(None, changes), None)


@dataclass(frozen=True)
class _Change:
    """Staged replacement data for a set of partitions.

    Once its manifest (note.json) is written, reads use the staged data until it has been applied.
    """

    folder: Location
    partitions: Partitions
    affected: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def unapplied(cls, folder: Location) -> "_Change | None":
        if (folder / "applied").exists() or not (folder / "note.json").exists():
            return None
        manifest = json.loads((folder / "note.json").read_note())
        partitions = {
            (_parse_partition_date(day), bucket)
            for day, bucket in manifest["partitions"]
        }
        # Legacy manifests store a single statement and its affected row count.
        if "statement" in manifest:
            return cls(
                folder, partitions, {manifest["statement"]: manifest["affected"]}
            )
        return cls(folder, partitions, manifest["affected"])

    def save(self, rows: DataFrame) -> None:
        rows.write.parquet((self.folder / "rows").path)
        partitions = [
            (str(day or _NULL_PARTITION), bucket) for day, bucket in self.partitions
        ]
        manifest = {"partitions": partitions, "affected": self.affected}
        (self.folder / "note.json").write_note(json.dumps(manifest))

    def rows(self, schema: StructType) -> DataFrame:
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / "rows").path
        )

    def mark_applied(self) -> None:
        (self.folder / "applied").make_folder()


def _get_partition_dates(partitions: Partitions) -> set[date | None]:
    return {day for day, _ in partitions}


def _parse_partition_date(label: str) -> date | None:
    return None if label == _NULL_PARTITION else date.fromisoformat(label)
