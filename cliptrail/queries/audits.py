"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from cliptrail.operators import audits
from cliptrail.sources.tables import read_table, read_table_for_parsing


def capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unreadable, login-gated, unavailable and normal captures per day."""
    return audits.count_capture_classes(
        read_table_for_parsing(spark, data_dir, "captures")
    )


def unavailable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that the site reported as removed or hidden, with the reported status."""
    return audits.find_unavailable(read_table_for_parsing(spark, data_dir, "captures"))


def id_url_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded records whose post ID does not appear in their URL."""
    return audits.find_id_mismatches(read_table(spark, data_dir, "post_snapshots"))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily run's counts, from scheduled URLs to distinct records."""
    config = read_table(spark, data_dir, "job_config")
    return audits.reconcile_runs(
        config, read_table_for_parsing(spark, data_dir, "captures")
    )


def revisit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled visits that produced usable metrics, by cohort and region."""
    config = read_table(spark, data_dir, "job_config")
    return audits.measure_coverage(
        config, read_table_for_parsing(spark, data_dir, "captures")
    )


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile item keys and their types by day to detect payload schema drift."""
    return audits.item_key_census(read_table_for_parsing(spark, data_dir, "captures"))


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings, distinct values and malformed counters by week and column."""
    return audits.profile_columns(read_table(spark, data_dir, "post_snapshots"))
