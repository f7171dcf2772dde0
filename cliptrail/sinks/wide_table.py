"""Store JSON records as a table with one typed column per key, for any number of keys.

Spark cannot plan a query over many thousands of columns, so the columns are split into groups that
share a row ID. Each group is plain Parquet, and a read joins only the groups that it needs.

    <path>/                 all rows, with the most frequently populated columns
    <path>/_groups/<n>/     additional columns, for the rows that have any of them
    <path>/_columns/        column metadata: each key's group, type and counts; written last
"""

import logging
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby, islice
from operator import attrgetter

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cliptrail.functions.binding import column_named
from cliptrail.functions.json_values import Json
from cliptrail.operators.detection import schema_from_key_profile, cast_fields
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.ordering import number_rows
from cliptrail.scratch import materialize, make_scratch_path
from cliptrail.storage import StagingFolder

log = logging.getLogger(__name__)

ROW_ID = "_row_id"
COLUMNS_PER_GROUP = 500

# A nested column whose type string is longer than this gets its own group.
_WIDE_TYPE_THRESHOLD = 1000
_MAX_CONCURRENT_GROUPS = 4


@dataclass(frozen=True)
class WideTable:
    spark: SparkSession
    path: str

    def write(self, records: DataFrame, keys: DataFrame) -> None:
        """Overwrite the table with materialized (`ROW_ID`, `record`) rows.

        `keys` is the output of `profile_keys` for those records.
        """
        column_metadata = materialize(_assign_column_groups(keys))
        fields_df = records.select(
            ROW_ID, Json(F.col("record")).fields().alias("fields")
        )
        self._write_group(fields_df, 0, column_metadata.filter("group = 0").collect())
        extra_columns = column_metadata.filter("group > 0")
        if not extra_columns.isEmpty():
            self._write_further_groups(fields_df, extra_columns)
        column_metadata.write.parquet(f"{self.path}/_columns")
        for key in (
            column_metadata.filter("open_ended").select("column_name").toLocalIterator()
        ):
            log.warning(
                "%s has too many nested names to type them; it holds variants", *key
            )

    def columns(self) -> DataFrame:
        """Return the key profile, including the `group` that stores each key."""
        return self.spark.read.parquet(f"{self.path}/_columns/part-*")

    def read(self, keys: Collection[str]) -> DataFrame:
        """Read all rows for the given JSON keys, with columns sorted by key in code point order."""
        key_profiles = self.columns().filter(F.col("column_name").isin(*keys)).collect()
        if unknown_keys := {*keys} - {key.column_name for key in key_profiles}:
            raise KeyError(f"no such keys: {sorted(unknown_keys)}")
        target_schema = schema_from_key_profile(key_profiles, reserved=[ROW_ID])
        aliases = {field.metadata["key"]: field.name for field in target_schema}

        def read_group(group: int) -> DataFrame:
            df = self.spark.read.parquet(self._folder(group))
            cols = {
                field.metadata.get("key"): column_named(field.name)
                for field in df.schema
            }
            return df.select(
                ROW_ID, *(cols[k].alias(aliases[k]) for k in cols.keys() & aliases)
            )

        joined_df = read_group(0)
        for group in {key.group for key in key_profiles} - {0}:
            joined_df = joined_df.join(read_group(group), ROW_ID, "left")
        return joined_df.to(target_schema)

    def _folder(self, group: int) -> str:
        return f"{self.path}/_groups/{group}" if group else self.path

    def _write_group(
        self, fields_df: DataFrame, group: int, keys: Iterable[Row]
    ) -> None:
        df = cast_fields(
            fields_df, schema_from_key_profile(keys, reserved=[ROW_ID]), keep=[ROW_ID]
        )
        df.write.parquet(self._folder(group), mode="overwrite")

    def _write_further_groups(
        self, fields_df: DataFrame, column_metadata: DataFrame
    ) -> None:
        """Write the additional column groups.

        Values are partitioned by group in one pass, so each write scans only its own partition.
        """
        values_df = fields_df.select(
            ROW_ID, F.explode("fields").alias("column_name", "value")
        )
        group_fields = F.map_from_entries(
            F.collect_list(F.struct("column_name", "value"))
        )
        grouped_df = (
            join_skewed(
                values_df,
                column_metadata.select("column_name", "group"),
                ["column_name"],
            )
            .groupBy("group", ROW_ID)
            .agg(group_fields.alias("fields"))
            .hint("rebalance", "group")
        )
        staging = StagingFolder(
            self.spark, make_scratch_path(self.spark, "column-groups")
        )

        @inheritable_thread_target(self.spark)
        def write_staged_group(keys: list[Row]) -> None:
            group = keys[0].group
            df = self.spark.read.schema(fields_df.schema).parquet(
                f"{staging.path}/group={group}"
            )
            self._write_group(df, group, keys)

        try:
            grouped_df.write.partitionBy("group").parquet(staging.path)
            sorted_keys = column_metadata.orderBy("group").toLocalIterator()
            groups = (
                list(keys) for _, keys in groupby(sorted_keys, attrgetter("group"))
            )
            with ThreadPoolExecutor(_MAX_CONCURRENT_GROUPS) as pool:
                while batch := list(islice(groups, _MAX_CONCURRENT_GROUPS)):
                    list(pool.map(write_staged_group, batch))
        finally:
            staging.discard()


def _assign_column_groups(keys: DataFrame) -> DataFrame:
    """Rank keys by populated count and assign each a `group`, identified by its first rank."""
    is_wide = F.coalesce(F.length("nested_type") > _WIDE_TYPE_THRESHOLD, F.lit(False))
    rank = F.col("pos")
    group = F.when(is_wide, rank).otherwise(rank - rank % COLUMNS_PER_GROUP)
    ranked_df = number_rows(keys, [is_wide, F.desc("filled"), "column_name"])
    return ranked_df.withColumn("group", group).drop("pos")
