"""Predict a post's day-7 plays from its day-3 visit.

The model is a linear regression of the gain in ln(1 + plays). Newer posts, ads and frequently
shared posts gain the most.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.analytics.visits import filter_post_rows
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import materialize

MODEL_PATH = "models/day7_plays"

# Pseudo-count that smooths engagement rates, so posts with few plays do not dominate the fit.
_PRIOR_PLAYS = 20


def forecast_plays(
    workspace: Workspace, snapshots: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on posts first visited before `holdout_start`, then predict for every post.

    The `day7_plays` report compares the holdout error with a mean-gain baseline. With no training
    data, `fitted` is false, no model is saved, and the prediction is the day-3 play count.
    """
    posts = materialize(
        get_day3_posts(snapshots).withColumn(
            "held_out", F.col("visited_on") >= holdout_start
        )
    )
    train_df = posts.filter(~F.col("held_out") & F.isnotnull("plays_7d")).withColumn(
        "gain", _log_play_growth()
    )
    mean_gain = train_df.agg(F.avg("gain")).first()[0]
    if mean_gain is None:
        scored = posts.withColumn("predicted_plays", F.col("plays_3d").cast("double"))
    else:
        estimator = LinearRegression(labelCol="gain", regParam=1e-3, solver="normal")
        model = estimator.fit(_with_features(train_df))
        model.write().overwrite().save(workspace.folder(MODEL_PATH))
        scored = predict(model, posts)

    log_error = F.log1p("predicted_plays") - F.log1p("plays_7d")
    metrics = scored.filter("held_out").agg(
        F.lit(mean_gain is not None).alias("fitted"),
        F.count("plays_7d").alias("held_out_posts"),
        F.avg(F.abs(log_error)).alias("error"),
        F.avg(F.abs(_log_play_growth() - (mean_gain or 0.0))).alias("baseline_error"),
    )
    workspace.report("day7_plays", metrics)
    return scored.select(
        "share_url", "held_out", "plays_3d", "plays_7d", "predicted_plays"
    )


def score_later_posts(workspace: Workspace, snapshots: DataFrame) -> DataFrame:
    """Predict day-7 plays with the saved model."""
    scored = predict(
        LinearRegressionModel.load(workspace.folder(MODEL_PATH)),
        get_day3_posts(snapshots),
    )
    return scored.select("share_url", "plays_3d", "predicted_plays")


def get_day3_posts(snapshots: DataFrame) -> DataFrame:
    """Return the day-3 metrics, and `plays_7d` if known, of each post with a day-3 play count."""

    def day3_value(column: str) -> Column:
        return F.when(F.col("rescrape_3d") == 1, F.col(column))

    day3_columns = ("likes", "comments", "shares", "followers", "is_ads", "create_time")
    return (
        filter_post_rows(snapshots)
        .filter(F.isnotnull("plays"))
        .groupBy("share_url")
        .agg(
            F.max(day3_value("plays")).alias("plays_3d"),
            F.max(F.when(F.col("rescrape_7d") == 1, F.col("plays"))).alias("plays_7d"),
            F.min(day3_value("scrape_date")).alias("visited_on"),
            *[F.max(day3_value(name)).alias(name) for name in day3_columns],
        )
        .filter(F.isnotnull("plays_3d"))
    )


def predict(model: LinearRegressionModel, posts: DataFrame) -> DataFrame:
    """Add `predicted_plays` to the output of `get_day3_posts`."""
    plays = F.greatest(F.expm1(F.log1p("plays_3d") + F.col("prediction")), F.lit(0.0))
    return model.transform(_with_features(posts)).select(
        *posts.columns, plays.alias("predicted_plays")
    )


def _log_play_growth() -> Column:
    return F.log1p("plays_7d") - F.log1p("plays_3d")


def _with_features(posts: DataFrame) -> DataFrame:
    def smoothed_rate(name: str) -> Column:
        return F.sqrt(F.col(name) / (F.col(name) + F.col("plays_3d") + _PRIOR_PLAYS))

    days = (
        F.datediff("visited_on", F.col("create_time").cast("date"))
        - F.hour("create_time") / 24
    )
    age = F.when(days > 0, days)
    raw_features = {
        "log_plays": F.log1p("plays_3d"),
        "log_followers": F.log1p("followers"),
        "log_age": F.log1p(age),
        "log_age_gain": F.log1p(age + 4) - F.log1p(age),
        "ad": F.col("is_ads").cast("double"),
        "like_rate": smoothed_rate("likes"),
        "comment_rate": smoothed_rate("comments"),
        "share_rate": smoothed_rate("shares"),
    }
    features = {
        name: F.coalesce(value, F.lit(0.0)) for name, value in raw_features.items()
    }
    features |= {
        f"no_{name}": value.isNull().cast("double")
        for name, value in raw_features.items()
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(posts.withColumns(features))
