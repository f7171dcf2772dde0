"""Read exported job inputs: TSV configs and YAML lists of URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import with_materialized_column
from cliptrail.functions.documents import block_sequence, parse_yaml_strings
from cliptrail.functions.paths import file_name, parse_folder_day
from cliptrail.functions.text import SEPARATORS, strip
from cliptrail.operators.frames import enforce_schema
from cliptrail.operators.ordering import last_per_key
from cliptrail.schemas import JOB_CONFIG
from cliptrail.sources.files import FileSource, read_text_files

# A cell may start with a quoted section, which can contain tabs, line breaks and doubled quotes.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^\t\r\n]++|\r(?!\n))*+'
_LINE_PATTERN = rf"(?!\r?\n|\z)({_CELL_PATTERN}(?:\t{_CELL_PATTERN})*+)"


def read_config_text(files: FileSource) -> DataFrame:
    """Read all .tsv files into `path`, a 1-based `row_no` and the nine config columns as strings.

    Spark's CSV reader assumes one header for all files and does not number rows. Here each file
    is parsed with its own header, and the row number breaks ties between duplicate URLs.
    """
    lines = F.regexp_extract_all("content", F.lit(_LINE_PATTERN), 1)
    header, cells = F.col("header"), F.col("cells")

    def extract_column(name: str) -> Column:
        pos_from_end = F.array_position(F.reverse(header), name).cast("int")
        value = F.when(pos_from_end > 0, F.get(cells, F.size(header) - pos_from_end))
        return F.nullif(value, F.lit("")).alias(name)

    return (
        read_text_files(files, F.col("path").endswith(".tsv"))
        .select("path", lines.alias("lines"))
        .withColumn("header", _split_cells(F.get("lines", 0)))
        .select("path", header, F.posexplode("lines").alias("row_no", "line"))
        .filter(F.col("row_no") > 0)
        .withColumn("cells", _split_cells(F.col("line")))
        .select("path", "row_no", *map(extract_column, JOB_CONFIG.names))
    )


def read_config(files: FileSource) -> DataFrame:
    """Read config rows and cast them to `JOB_CONFIG`. Values that fail the cast become null."""
    return enforce_schema(read_config_text(files), JOB_CONFIG, keep=["path", "row_no"])


def read_config_lookup(files: FileSource) -> DataFrame:
    """Read config rows as strings, deduplicated by folder date and stripped URL.

    Keeps the last row for each key, ordered by path and then row number.
    """
    day = parse_folder_day(F.col("path"))
    url = strip(F.col("share_url"), SEPARATORS)
    config_df = read_config_text(files).withColumns(
        {"scrape_date": day, "share_url": url}
    )
    return last_per_key(config_df, ["scrape_date", "share_url"], ["path", "row_no"])


def parse_url_lists(files: FileSource) -> DataFrame:
    """Parse each share_urls*.yaml file into `urls`, or a `problem`: invalid, too_deep or no_list.

    Lists with one string per line, such as the exports, are parsed in the JVM. Only other YAML
    falls back to the Python parser.
    """
    name = file_name(F.col("path"))
    files_df = read_text_files(
        files, name.startswith("share_urls") & name.endswith(".yaml")
    )
    files_df = with_materialized_column(
        files_df, "plain", block_sequence(F.col("content"))
    )
    fallback_result = parse_yaml_strings(F.when(F.isnull("plain"), F.col("content")))
    problem = F.when(F.isnull("urls"), F.coalesce("general.problem", F.lit("no_list")))
    return (
        files_df.withColumn("general", fallback_result)
        .withColumn("urls", F.coalesce("plain", "general.value"))
        .select("path", "urls", problem.alias("problem"))
    )


def explode_url_lists(url_lists_df: DataFrame) -> DataFrame:
    """Explode the output of `parse_url_lists` into one row per URL, with a 0-based `pos`."""
    return url_lists_df.select("path", F.posexplode("urls").alias("pos", "share_url"))


def _split_cells(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        quoted, suffix = (
            F.regexp_extract(cell, rf'(?s)"({_QUOTED_TEXT_PATTERN})"?+(.*)', n)
            for n in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(F.lit("\t"), line), F.lit(rf"\t({_CELL_PATTERN})"), 1
    )
    return F.transform(cells, unquote)
