"""Queries that read and parse stored files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.plans.capture import pack_capture_files
from cliptrail.plans.workspace import Workspace
from cliptrail.scratch import materialize
from cliptrail.sources import config_files, documents, json_files, record_files
from cliptrail.sources.tables import read_table_for_parsing

# Search results are stored under search/<keyword>/.
KEYWORD_DEPTH = 2


def read_config_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported config files as typed rows, numbered within each file."""
    return config_files.read_config(
        read_table_for_parsing(spark, data_dir, "config_files")
    )


def read_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the exported URL lists in order, and report unreadable lists."""
    url_lists = materialize(
        config_files.parse_url_lists(
            read_table_for_parsing(spark, data_dir, "config_files")
        )
    )
    unreadable = url_lists.filter(F.isnull("urls")).select("path", "problem")
    Workspace.scratch(spark, "url-lists").report("unreadable_url_lists", unreadable)
    return config_files.explode_url_lists(url_lists)


def scan_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact readable capture files into a date-partitioned table; return each file's status."""
    files = read_table_for_parsing(spark, data_dir, "capture_files")
    return pack_capture_files(Workspace.scratch(spark, "capture-files"), files)


def skipped_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record files that a load would fully or partially skip, with the reason."""
    entries = record_files.read_record_files(
        read_table_for_parsing(spark, data_dir, "record_files")
    )
    return record_files.build_file_report(entries).filter(F.isnotnull("problem"))


def read_documents(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read each JSON, YAML or text file as one document, and report files that yield none."""
    files = read_table_for_parsing(spark, data_dir, "config_files")
    loaded = materialize(documents.load_documents(files, strict))
    unreadable = loaded.filter(F.isnull("document")).select("path", "problem")
    Workspace.scratch(spark, "documents").report("unreadable_documents", unreadable)
    return loaded.drop("problem")


def scan_json_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records, aligned by name, for keywords with no bad files; report on every keyword."""
    files = read_table_for_parsing(spark, data_dir, "search_files")
    report, records = json_files.read_prefixes_strictly(files, KEYWORD_DEPTH)
    records.write.parquet(
        Workspace.scratch(spark, "strict-scan").folder("search_records")
    )
    return report


def scan_json_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per search hit and one per skipped file."""
    return json_files.read_hits(read_table_for_parsing(spark, data_dir, "search_files"))


def unwrap_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search result files, repairing double-encoded JSON."""
    return documents.unwrap_documents(
        read_table_for_parsing(spark, data_dir, "search_files")
    )
