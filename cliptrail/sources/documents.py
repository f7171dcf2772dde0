"""Read each file as a single document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match, with_materialized_column
from cliptrail.functions.documents import canonical_json, yaml_to_json
from cliptrail.functions.json_values import is_too_large, parse_json
from cliptrail.scratch import materialize
from cliptrail.sources.files import FileSource, raise_on_bad_files, read_text_files


def load_documents(files: FileSource, strict: bool = False) -> DataFrame:
    """Load each file's `format` and `document`: canonical JSON for .json and .yaml, else raw text.

    A file that cannot be loaded gets a `problem` or, if `strict`, raises `BadFileError`. `ok`
    indicates whether the content is valid: false if it is `invalid`, true if it is valid but
    `too_large`, and null if it is `too_deep` to validate.
    """
    path = F.col("path")
    content = F.col("content")
    file_format = F.col("format")
    extension_rules = [
        (path.endswith(".json"), "json"),
        (path.endswith(".yaml"), "yaml"),
    ]
    files_df = (
        read_text_files(files)
        .withColumn("format", first_match(extension_rules, default="text"))
        .withColumn("json", F.when(file_format == "json", content))
    )
    parsed_df, json_value = parse_json(
        files_df, "json", exact_numbers=True, set_aside=True
    )
    document = F.coalesce(
        F.when(file_format == "text", content),
        canonical_json(F.col("compact")),
        "yaml.value",
    )
    too_large = F.isnotnull("compact") | is_too_large(F.col("json"))
    problem = first_match(
        [(F.isnotnull("document"), None), (too_large, "too_large")],
        default=F.coalesce("yaml.problem", F.lit("invalid")),
    )
    is_valid = first_match(
        [
            (F.col("problem") == "invalid", False),
            (F.col("problem") == "too_deep", None),
        ],
        True,
    )
    docs_df = (
        with_materialized_column(parsed_df, "compact", json_value.source())
        .withColumn("yaml", yaml_to_json(F.when(file_format == "yaml", content)))
        .withColumn("document", document)
        .withColumn("problem", problem)
        .select("path", "format", is_valid.alias("ok"), "document", "problem")
    )
    if strict:
        docs_df = materialize(docs_df)
        raise_on_bad_files(
            docs_df.filter(~F.col("ok")), "the content is not valid for its format"
        )
        raise_on_bad_files(
            docs_df.filter(F.isnull("document")), "too large or deep to read"
        )
    return docs_df


def unwrap_documents(files: FileSource) -> DataFrame:
    """Decode one layer of each file that is a single JSON string; leave other files unchanged.

    Returns whether the file was `wrapped`, the `document`, its `kind` and its number of `elements`.
    """
    content = F.col("content")
    # Only text that starts with a quote can be a JSON string, so other files are parsed just once.
    df = read_text_files(files).withColumn(
        "quoted", F.when(content.rlike(r'\A\s*+"'), content)
    )
    outer_df, outer = parse_json(df, "quoted")
    parsed_df, inner = parse_json(
        outer_df.withColumn("candidate", F.coalesce(outer.text(), content)), "candidate"
    )
    return parsed_df.select(
        "path",
        outer.readable().alias("wrapped"),
        F.coalesce(inner.kind(), F.lit("invalid")).alias("kind"),
        inner.size().alias("elements"),
        F.when(inner.readable(), F.col("candidate")).alias("document"),
    )
