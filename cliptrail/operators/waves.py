"""Split slow work into batches (waves), so each wave's results can be saved before the next."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.scratch import make_scratch_path


def split_into_waves(
    df: DataFrame, keys: Sequence[str], size: int | None, count: int | None = None
) -> Iterator[DataFrame]:
    """Yield waves of about `size` rows, or a single wave if `size` is not set.

    Rows with equal keys stay in the same wave. Rows are staged sorted by wave, so each wave reads
    only its own Parquet pages. Pass the row `count`, if known, to avoid recomputing it.
    """
    num_waves = (
        math.ceil((df.count() if count is None else count) / size) if size else 1
    )
    if num_waves <= 1:
        yield df
        return
    spark = df.sparkSession
    staging_path = make_scratch_path(df.sparkSession, "waves")
    with_wave = df.withColumn(
        "_wave", F.pmod(F.xxhash64(F.lit("wave"), *keys), F.lit(num_waves))
    )
    with_wave.orderBy("_wave").write.parquet(staging_path)
    staged = spark.read.schema(with_wave.schema).parquet(staging_path)
    for wave in range(num_waves):
        yield staged.filter(F.col("_wave") == wave).drop("_wave")
