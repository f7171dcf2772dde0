"""Read Parquet tables and query them with SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import TABLES
from cliptrail.sinks.day_table import compute_bucket_count
from cliptrail.storage import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read <data_dir>/<name>.parquet, a file or a folder, with its declared schema.

    If that path does not exist, try `data_dir` as a workspace and read the jobs' output table.
    """
    path = f"{data_dir}/{name}.parquet"
    if not Location(spark, path).exists() and (
        views := Workspace(spark, data_dir).views([name])
    ):
        return views[name]
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with enough partitions to parse its pages, payloads or files in parallel.

    Such text compresses so well that a few file splits can take minutes to process. A table that
    would leave at least half the cores idle is repartitioned across all of them; a larger one is
    not shuffled.
    """
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > cores // 2:
        return df
    return df.repartition(cores, df.columns[0])


def create_workspace_for_table(
    spark: SparkSession, data_dir: str, name: str, label: str
) -> Workspace:
    """Create an empty workspace with enough buckets for one day to hold a third of the table."""
    size = sum(
        Location(spark, f"{data_dir}/{name}{suffix}").size()
        for suffix in (".parquet", "")
    )
    return Workspace.scratch(spark, label, compute_bucket_count(size // 3))


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a SQL statement against the catalog and `tables`, which are registered as temp views.

    `:name` parameters are bound, never interpolated into the SQL. An invalid statement raises.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
