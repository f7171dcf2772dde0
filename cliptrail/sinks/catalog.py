"""Create and load Spark catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cliptrail.sinks.formats import get_format_options
from cliptrail.storage import Location


def create_table(
    spark: SparkSession,
    table_name: str,
    schema: StructType,
    format: str = "parquet",
    path: str | None = None,
) -> None:
    """Create an empty external table at `path`, or a managed table if no path is given."""
    options = get_format_options(format)
    if path:
        Location(spark, path).make_folder()
    spark.catalog.createTable(table_name, path, format, schema, **options)


def load_table(
    df: DataFrame,
    table_name: str,
    format: str = "parquet",
    mode: str = "append",
    path: str | None = None,
    schema: StructType | None = None,
) -> bool:
    """Insert `df` by column name, creating a missing table from `format`, `path` and `schema`.

    `mode` is `append` or `overwrite`. Any other value writes only if the table is empty; a
    non-empty table is left unchanged and False is returned.
    """
    spark = df.sparkSession
    get_format_options(format)
    if not spark.catalog.tableExists(table_name):
        create_table(spark, table_name, schema or df.schema, format, path)
    target_df = spark.table(table_name)
    if mode not in ("append", "overwrite") and not target_df.isEmpty():
        return False
    df.to(target_df.schema).write.insertInto(table_name, overwrite=mode == "overwrite")
    return True
