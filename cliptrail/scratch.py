"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="cliptrail-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute `df` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_measuring(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize `df` and return it with the observed `metrics`, without running an extra job."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    df = materialize(
        df.observe(
            observation, *(m.alias(n) for m, n in zip(metrics, names, strict=True))
        )
    )
    return df, list(map(observation.get.get, names))


def total_bytes() -> Column:
    """Return an aggregate expression for the total size in bytes of all rows as JSON."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `df` and broadcast it if it fits in `max_bytes`; otherwise the join shuffles."""
    df, (size_bytes,) = materialize_measuring(df, total_bytes())
    return F.broadcast(df) if size_bytes <= max_bytes else df
