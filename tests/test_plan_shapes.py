"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re
from types import SimpleNamespace

import pytest

from cliptrail.cli import discover_queries
from cliptrail.operators.capture import get_successful_requests
from cliptrail.operators.cooccurrence import find_cooccurring_pairs
from cliptrail.operators.joins import join_skewed
from cliptrail.operators.worklist import filter_due_on
from cliptrail.schemas import JOB_CONFIG
from cliptrail.scratch import make_scratch_path, get_checkpoint_dir
from cliptrail.sources.json_files import read_prefixes_strictly
from cliptrail.sources.tables import read_table
from tests.helpers import DAY, make_df

# Queries that run as a single plan, mapped to their expected number of JSON parses.
SINGLE_PLANS = {
    "author_name_history": 0,
    "author_weekly_growth": 0,
    "capture_audit": 1,
    "capture_pass_progress": 2,
    "config_last_wins": 0,
    "engagement_growth": 0,
    "flag_challenge_pages": 0,
    "keyword_post_performance": 1,
    "missing_keyword_pages": 0,
    "payload_index_path": 1,
    "read_config_tsv": 0,
    "resolve_attempts": 1,
    "revisit_coverage": 1,
    "rewrite_request_query": 0,
    "run_counts": 1,
    "scan_json_lenient": 1,
    "snapshot_column_profile": 0,
    "supersede_gated_pages": 1,
    "unavailable_posts": 1,
}


@pytest.fixture(scope="module", autouse=True)
def whole_plans(spark):
    conf_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    for key in conf_keys:
        spark.conf.set(key, 10_000)
    yield
    for key in conf_keys:
        spark.conf.unset(key)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(("name", "parses"), SINGLE_PLANS.items())
def test_plan_is_jvm_only_and_distributed_without_redundant_parsing(
    spark, data_dir, name, parses
):
    plan = get_executed_plan(discover_queries()[name](spark, data_dir))
    assert not re.search("Python|InPandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("parseJson") == parses


@pytest.mark.parametrize(
    "name", ["top_posts_by_region", "music_leaderboard", "resolve_asset_fetches"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(discover_queries()[name](spark, data_dir)),
    )


def test_top_posts_and_totals_reuse_exchange(spark, data_dir):
    top_posts_df = discover_queries()["top_posts_by_region"](spark, data_dir)
    top_posts_df.collect()
    assert "ReusedExchange" in get_executed_plan(top_posts_df)


@pytest.fixture
def session(spark):
    """Return a session with an 8 KB skewed partition threshold and auto-broadcast disabled."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(key, value)
    return session


def test_skewed_tag_partition_is_split(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    item_expr = "explode(if(id < 2000, array('hot', concat('rare', id div 2)), array('hot'))) AS item"
    baskets_df = session.range(40_000, numPartitions=8).selectExpr(
        "id AS basket", item_expr
    )
    pair_count_df = find_cooccurring_pairs(baskets_df).groupBy().count()
    assert pair_count_df.collect() == [(1000,)]
    assert re.search(
        r"skew=true\) \[_route#\w+, item#", get_executed_plan(pair_count_df)
    )


def test_skewed_prefix_partition_is_split(session):
    files_df = session.range(40_000, numPartitions=8).selectExpr(
        "concat('s/', if(id % 20 = 0, id, 0), '/', id) AS path",
        "to_json(struct(id)) AS content",
    )
    summary_df = read_prefixes_strictly(files_df, 2)[1].selectExpr(
        "count(cells)", "max(path)"
    )
    assert summary_df.collect()[0][0] == 40_000
    assert "skew=true" in get_executed_plan(summary_df)


def test_skew_join_applies_between_aggregations_on_join_key(session):
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 20 = 0, id, 0) AS key", "id"
    )
    lookup_df = (
        session.range(200_000).selectExpr("id div 2 AS key").groupBy("key").count()
    )

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key").sum("id", "count")
        assert len(totals_df.collect()) == 5000
        return "skew=true" in get_executed_plan(totals_df)

    assert uses_skew_join(join_skewed(skewed_df, lookup_df, ["key"], "left"))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_report_scan_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(discover_queries()["author_name_history"](spark, data_dir))
    columns = re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["scrape_date", "author_id", "author_uniqueId", "author_nickname"]


def test_date_filter_is_pushed_down_to_scans(spark, data_dir, workspace):
    config_df = read_table(spark, data_dir, "job_config")
    assert "EqualTo(job_date,2025-01-08)" in get_executed_plan(
        filter_due_on(config_df, DAY)
    )
    log_dfs = [
        read_table(spark, data_dir, name) for name in ("post_pages", "api_responses")
    ]
    requests_df = get_successful_requests(*log_dfs, keep_html=False).where(
        f"scrape_date = '{DAY}'"
    )
    assert get_executed_plan(requests_df).count("EqualTo(scrape_date,2025-01-08)") == 2
    workspace.job_config.append(make_df(spark, JOB_CONFIG, [{"job_date": DAY}]))
    assert re.search(
        r"PartitionFilters: \[[^]]*2025-01-08",
        get_executed_plan(workspace.job_config.read([DAY])),
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "a").startswith(get_checkpoint_dir(spark))
    assert make_scratch_path(spark, "a") != make_scratch_path(spark, "a")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
