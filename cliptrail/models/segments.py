"""Segment authors by audience and activity, using k-means on log-transformed counters."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.analytics.visits import with_counters
from cliptrail.operators.frames import create_literal_df
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import BOOLEAN, build_schema
from cliptrail.scratch import materialize

MODEL_PATH = "models/author_segments"
FEATURE_COLUMNS = ("followers", "following", "hearts", "videos")

# A single k-means run often converges to a poor local optimum.
MIN_STARTS = 3
_MAX_STARTS = 10


def segment_authors(
    workspace: Workspace, snapshots: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Assign a `segment` to every author with no nulls in `FEATURE_COLUMNS`.

    The `author_segments` report gives each segment's size and centroid, in ln(1 + x). With fewer
    than two distinct feature vectors, all authors are assigned to segment 0 and the `author_model`
    report has `fitted` set to false.
    """
    authors = materialize(
        with_counters(snapshots)
        .groupBy("author_id")
        .agg(*[F.max(name).alias(name) for name in FEATURE_COLUMNS])
        .dropna()
        .withColumn(
            "features", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
        )
    )
    k = authors.select(*FEATURE_COLUMNS).distinct().limit(num_segments).count()
    if k < 2:
        assigned = authors.withColumn("segment", F.lit(0))
    else:
        model = _fit(authors, k)
        model.write().overwrite().save(workspace.folder(MODEL_PATH))
        assigned = model.transform(authors)

    centroid = [F.avg(F.log1p(name)).alias(f"log_{name}") for name in FEATURE_COLUMNS]
    segment_stats = assigned.groupBy("segment").agg(
        F.count("*").alias("authors"), *centroid
    )
    workspace.report("author_segments", segment_stats)
    fit_status = create_literal_df(
        workspace.spark, build_schema(fitted=BOOLEAN), [(k >= 2,)]
    )
    workspace.report("author_model", fit_status)
    return assigned.select("author_id", *FEATURE_COLUMNS, "segment")


def _fit(authors: DataFrame, k: int) -> KMeansModel:
    """Return the lowest-cost model from at least `MIN_STARTS` k-means runs.

    Retry while the best model has an empty cluster, up to `_MAX_STARTS` runs in total.
    """
    estimator = KMeans(k=k, predictionCol="segment", maxIter=100, tol=1e-3)
    models = []
    for attempt in range(_MAX_STARTS):
        models.append(
            estimator.setParams(seed=attempt, initSteps=2 + attempt).fit(authors)
        )
        best = min(models, key=lambda model: model.summary.trainingCost)
        if len(models) >= MIN_STARTS and sum(map(bool, best.summary.clusterSizes)) == k:
            break
    return best
