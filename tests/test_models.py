import numpy as np
import pytest
from pyspark.sql import functions as F

from cliptrail.models import ads, plays, segments
from cliptrail.queries.insights import HELD_OUT_FROM
from cliptrail.schemas import COUNTER_COLUMNS, POST_SNAPSHOTS
from cliptrail.sources.tables import read_table
from tests.helpers import DAY, assert_rows, make_df


@pytest.fixture
def snapshots(spark, data_dir):
    return read_table(spark, data_dir, "post_snapshots")


def collect_by_post(df):
    return df.toPandas().set_index("share_url").sort_index()


def test_plays_forecast_beats_mean_gain_baseline_without_leakage(workspace, snapshots):
    posts = collect_by_post(plays.forecast_plays(workspace, snapshots, HELD_OUT_FROM))
    assert (
        np.isfinite(posts.predicted_plays).all() and (posts.predicted_plays >= 0).all()
    )
    log_gain = np.log1p(posts.plays_7d) - np.log1p(posts.plays_3d)
    baseline_mae = (
        (log_gain - log_gain[~posts.held_out].mean())[posts.held_out].abs().mean()
    )
    residuals = np.log1p(posts.predicted_plays) - np.log1p(posts.plays_7d)
    mae = residuals[posts.held_out].abs().mean()
    assert mae <= 0.7 * baseline_mae
    report = workspace.read_report("day7_plays").first()
    assert (report.error, report.baseline_error) == pytest.approx((mae, baseline_mae))

    day3_posts = collect_by_post(
        plays.score_later_posts(workspace, snapshots.where("rescrape_3d = 1"))
    )
    assert np.allclose(day3_posts.predicted_plays, posts.predicted_plays, rtol=1e-9)
    is_held_out_label = F.col("share_url").isin(*posts.index[posts.held_out]) & (
        F.col("rescrape_7d") == 1
    )
    perturbed_df = snapshots.withColumn(
        "stats_playCount",
        F.when(is_held_out_label, "1").otherwise(F.col("stats_playCount")),
    )
    rescored_posts = collect_by_post(
        plays.forecast_plays(workspace, perturbed_df, HELD_OUT_FROM)
    )
    assert np.allclose(rescored_posts.predicted_plays, posts.predicted_plays, rtol=1e-9)


def test_ad_classifier_ranks_held_out_posts_without_label_leakage(workspace, snapshots):
    posts = collect_by_post(ads.classify_ads(workspace, snapshots, HELD_OUT_FROM))
    assert posts.score.between(0, 1).all()
    test_set = posts[posts.held_out].dropna()
    is_ad = test_set.label.astype(bool)
    concordance = np.sign(
        test_set.score[is_ad].to_numpy()[:, None] - test_set.score[~is_ad].to_numpy()
    )
    auc = (concordance.mean() + 1) / 2
    assert auc >= 0.8
    assert workspace.read_report("ad_posts").first().area_under_roc == pytest.approx(
        auc
    )

    is_held_out = F.col("share_url").isin(*posts.index[posts.held_out])
    flipped_df = snapshots.withColumn("is_ads", F.col("is_ads") != is_held_out)
    assert collect_by_post(
        ads.classify_ads(workspace, flipped_df, HELD_OUT_FROM)
    ).score.equals(posts.score)


def test_segments_are_compact_and_stable(workspace, snapshots):
    authors = segments.segment_authors(workspace, snapshots).toPandas()
    points = np.log1p(authors[list(segments.FEATURE_COLUMNS)].to_numpy())
    labels = authors.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.3 * total_sum_of_squares
    report = workspace.read_report("author_segments").orderBy("segment").toPandas()
    assert list(report.authors) == list(np.bincount(labels))
    assert np.allclose(report.iloc[:, 2:], centroids)


@pytest.mark.parametrize(
    "counts", [[], [7, 7], [0, 1, 1, 9], [0] * 30 + [1, 2, 10**9, 10**9 + 1]]
)
def test_small_input_yields_one_segment_per_distinct_feature_vector(
    spark, workspace, counts
):
    rows = [
        {"scrape_date": DAY, "author_id": str(author)}
        | dict.fromkeys(COUNTER_COLUMNS, str(count))
        for author, count in enumerate(counts)
    ]
    authors = segments.segment_authors(
        workspace, make_df(spark, POST_SNAPSHOTS, rows)
    ).collect()
    assert len(authors) == len(counts)
    assert len({(row.followers, row.segment) for row in authors}) == len(set(counts))
    assert {row.segment for row in authors} == set(range(len(set(counts))))


@pytest.mark.parametrize("held_out_from", [DAY, DAY.replace(year=2030)])
def test_models_handle_zero_or_one_training_example(spark, workspace, held_out_from):
    post = {"scrape_date": DAY, "share_url": "u", "desc": "", "is_ads": False}
    visits = [post | {"rescrape_3d": 1, "stats_playCount": "4"}]
    visits += [post | {"rescrape_7d": 1, "stats_playCount": "9"}]
    snapshots_df = make_df(spark, POST_SNAPSHOTS, visits)
    has_training_data = held_out_from > DAY
    predictions_df = plays.forecast_plays(workspace, snapshots_df, held_out_from)
    assert_rows(
        predictions_df, "predicted_plays", [(9.0 if has_training_data else 4.0,)]
    )
    score = ads.classify_ads(workspace, snapshots_df, held_out_from).first().score
    assert score == pytest.approx(1 / 3 if has_training_data else 1 / 2, abs=1e-5)
