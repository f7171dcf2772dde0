"""URL allowlists and blocklists, matched on hashes of host-suffix and path-prefix expressions.

Each URL is expanded into the expressions that a rule could match. These are equi-joined to the
rules on a SHA-256 prefix, each match is verified against the full digest, and the longest rule
takes precedence. The cost does not grow with the number of rules, and page contents are never read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.llm.tables import ascii_lower, save
from cliptrail.operators.joins import join_skewed
from cliptrail.scratch import broadcast_if_small

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's `page_id`, the `host` and `path` of its `url`, its `rule` and `verdict`.

    `rules` has the columns `verdict` ("allow" or "block"), `host` and `path`. A rule matches URLs
    on its host or any subdomain whose path has the rule's path as a literal prefix. The longest
    `host + path` takes precedence; ties go to block rules, then to the rule that sorts last. If no
    rule matches, the verdict is `default`.

    A null URL, or one without "://", has an empty host and path and matches no rule. A null rule
    path is treated as empty, and rules without a host or a valid verdict are ignored. Rules are
    deduplicated; duplicate pages and pages with null ids are processed like any other.
    Long URLs are not truncated, empty input gives empty output, and other columns are not read.
    """
    hashed_rules = _rule_digests(rules, prefix_bytes)
    # Safe to collect: each set has at most one value per character of the longest rule.
    host_depths, path_lengths = hashed_rules.agg(
        F.collect_set("depth"), F.collect_set("length")
    ).first()
    url = F.coalesce("url", F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    suffixes = F.transform(
        _sorted_int_array(host_depths), lambda n: _host_suffix(F.col("host"), n)
    )
    prefixes = F.transform(_sorted_int_array(path_lengths), lambda n: F.left("path", n))
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = (
        parsed_urls.select("host", "path")
        .distinct()
        .withColumn("host_suffix", F.explode(F.array_distinct(suffixes)))
        .withColumn("path_prefix", F.explode(F.array_distinct(prefixes)))
        .withColumn("expression", _digest(F.col("host_suffix"), F.col("path_prefix")))
        .withColumn("short_hash", F.substring("expression", 1, prefix_bytes))
        .join(broadcast_if_small(hashed_rules.drop("depth", "length")), "short_hash")
        .groupBy("host", "path")
        .agg(
            F.max(F.when(F.col("expression") == F.col("digest"), precedence)).alias(
                "winner"
            )
        )
    )
    return join_skewed(parsed_urls, best_matches, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _rule_digests(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return save(
        rules.filter(F.col("verdict").isin("allow", "block") & (F.col("host") != ""))
        .select(
            "verdict",
            F.concat(host, path).alias("rule"),
            _digest(host, path).alias("digest"),
            F.size(F.split(host, r"\.")).alias("depth"),
            F.length(path).alias("length"),
        )
        .withColumn("short_hash", F.substring("digest", 1, prefix_bytes))
        .distinct()
    )


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _host_suffix(host: Column, count: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -count)


def _sorted_int_array(values: list[int]) -> Column:
    return F.lit(sorted(values)).cast("array<int>")
