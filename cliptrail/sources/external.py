"""Read external warehouse tables through any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from cliptrail.functions.dates import to_utc_timestamp_ntz
from cliptrail.schemas import TEXT

CATALOG = "table"

# Unless overridden, malformed records fail the read and values are preserved exactly.
_DEFAULT_OPTIONS = {
    # With a null sentinel that never occurs, only empty cells are null; "" stays an empty string.
    "csv": {"mode": "FAILFAST", "header": "true", "nullValue": "\0null"},
    "json": {"mode": "FAILFAST"},
    "jdbc": {"preferTimestampNTZ": "true"},
}


@dataclass(frozen=True)
class ExternalTable:
    """A data source's `format`, such as orc, jdbc or a connector name, and its `options`.

    The `CATALOG` format reads the Spark catalog table given by the `name` option.
    Options may contain passwords, so they are excluded from the repr.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table with its source types. CSV and JSON use the types in `schema` if given."""
        options = {**_DEFAULT_OPTIONS.get(self.format, {}), **self.options}
        if self.format == CATALOG:
            name = options.pop("name")
            return spark.read.options(**options).table(name)
        reader = spark.read.format(self.format).options(**options)
        if schema and self.format == "json":
            reader.schema(schema)
        elif schema and self.format == "csv":
            types = {column.name.lower(): column.dataType for column in schema}
            names = (
                reader.load().columns if options["header"] == "true" else schema.names
            )
            reader.schema(
                StructType([StructField(n, types.get(n.lower(), TEXT)) for n in names])
            )
        return reader.load()

    def read_days(
        self,
        spark: SparkSession,
        schema: StructType,
        date_col: str,
        start: date,
        end: date,
    ) -> DataFrame:
        """Read the `schema` columns of rows with `date_col` between `start` and `end`, inclusive.

        The projection and filter are pushed down where the source supports it. Column names match
        case-insensitively, and timestamps are converted to UTC. A missing column or a value that
        cannot be cast fails the read.
        """
        df = self.read(spark, schema).select(
            *(F.col(name).alias(name) for name in schema.names)
        )

        def try_cast(name: str) -> Column:
            actual = df.schema[name].dataType
            expected = schema[name].dataType
            value = (
                to_utc_timestamp_ntz(F.col(name))
                if actual == TimestampType()
                else F.col(name)
            )
            return value if actual == expected else value.try_cast(expected)

        def strict_cast(name: str) -> Column:
            error = F.raise_error(
                F.concat(F.lit(f"{name} cannot hold "), F.col(name).cast(TEXT))
            )
            return F.coalesce(try_cast(name), F.when(F.isnotnull(name), error)).alias(
                name
            )

        return df.filter(try_cast(date_col).between(start, end)).select(
            *map(strict_cast, schema.names)
        )
