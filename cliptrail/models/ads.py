"""Classify posts as ads or non-ads from their captions.

The model is naive Bayes over hashed tokens: one counting pass to train, one lookup to score.
"""

import math
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.operators.frames import create_literal_df
from cliptrail.plans.workspace import Workspace
from cliptrail.schemas import DOUBLE, INT, LONG, build_schema
from cliptrail.scratch import materialize

MODEL_PATH = "models/ad_posts"

# Caps the number of weights regardless of vocabulary size, so the model can be broadcast.
BUCKETS = 1 << 20

# Smoothing pseudo-count: add this many posts at the overall ad rate to dampen rare tokens.
PRIOR_POSTS = 20

# Store weights as fixed-point log-odds (integer millionths) so their sum is order-independent.
_WEIGHT_SCALE = 1e6
_WEIGHTS_SCHEMA = build_schema(bucket=INT, weight=LONG)
_BIAS_BUCKET = -1

# Tokens are words, single symbols such as emoji, and character bigrams in scripts without spaces.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+|\p{S}"
_CHAR_BIGRAM_PATTERN = r"(?=([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{2}))"


def classify_ads(
    workspace: Workspace, snapshots: DataFrame, holdout_start: date
) -> DataFrame:
    """Train on labelled posts first seen before `holdout_start`, then score every post.

    The `ad_posts` report gives the area under the ROC curve on the held-out labelled posts.
    """
    posts = materialize(
        get_captioned_posts(snapshots).withColumn(
            "held_out", F.col("first_date") >= holdout_start
        )
    )
    has_label = F.isnotnull("label")
    weights = learn_weights(posts.filter(has_label & ~F.col("held_out")))
    weights.write.parquet(workspace.folder(MODEL_PATH), mode="overwrite")
    scored = materialize(
        score_captions(
            workspace, posts.select("share_url", "label", "held_out", "caption")
        )
    )
    workspace.report(
        "ad_posts", _evaluate(scored.filter(has_label & F.col("held_out")))
    )
    return scored


def get_captioned_posts(snapshots: DataFrame) -> DataFrame:
    """Return one row per captioned post, with its max `caption`, `label` and `first_date`."""
    return (
        snapshots.filter(F.isnotnull("share_url"))
        .groupBy("share_url")
        .agg(
            F.max("desc").alias("caption"),
            F.bool_or("is_ads").alias("label"),
            F.min("scrape_date").alias("first_date"),
        )
        .filter(F.isnotnull("caption"))
    )


def learn_weights(train_df: DataFrame) -> DataFrame:
    """Fit each token bucket's contribution to the log-odds that a `caption` has a true `label`."""
    ad_count, post_count = train_df.agg(F.count_if("label"), F.count("*")).first()
    ad_rate = (ad_count + 1) / (post_count + 2)
    ad_weight = F.log1p(F.count_if("label") / (PRIOR_POSTS * ad_rate))
    non_ad_weight = F.log1p(F.count_if(~F.col("label")) / (PRIOR_POSTS * (1 - ad_rate)))
    bias = (_BIAS_BUCKET, int(math.log(ad_rate / (1 - ad_rate)) * _WEIGHT_SCALE))
    return (
        train_df.select("label", F.explode(_buckets(F.col("caption"))).alias("bucket"))
        .groupBy("bucket")
        .agg(((ad_weight - non_ad_weight) * _WEIGHT_SCALE).cast("long").alias("weight"))
        .union(create_literal_df(train_df.sparkSession, _WEIGHTS_SCHEMA, [bias]))
    )


def score_captions(workspace: Workspace, posts: DataFrame) -> DataFrame:
    """Score distinct posts with the saved model, replacing `caption` with a `score` from 0 to 1."""
    weights = workspace.spark.read.schema(_WEIGHTS_SCHEMA).parquet(
        workspace.folder(MODEL_PATH)
    )
    buckets = F.array_append(_buckets(F.col("caption")), _BIAS_BUCKET)
    return (
        posts.withColumn("bucket", F.explode(buckets))
        .join(F.broadcast(weights), "bucket")
        .groupBy(*posts.drop("caption").columns)
        .agg((1 / (1 + F.exp(-F.sum("weight") / _WEIGHT_SCALE))).alias("score"))
    )


def _buckets(caption: Column) -> Column:
    words = F.regexp_extract_all(F.lower(caption), F.lit(_WORD_PATTERN), 0)
    bigrams = F.regexp_extract_all(caption, F.lit(_CHAR_BIGRAM_PATTERN), 1)
    return F.array_distinct(
        F.transform(
            F.concat(words, bigrams),
            lambda token: F.pmod(F.hash(token), F.lit(BUCKETS)),
        )
    )


def _evaluate(scored: DataFrame) -> DataFrame:
    ad_count, post_count = scored.agg(F.count_if("label"), F.count("*")).first()
    auc = None
    if 0 < ad_count < post_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
        auc = evaluator.evaluate(
            scored.withColumn("label", F.col("label").cast("double"))
        )
    schema = build_schema(held_out_posts=LONG, held_out_ads=LONG, area_under_roc=DOUBLE)
    return create_literal_df(scored.sparkSession, schema, [(post_count, ad_count, auc)])
