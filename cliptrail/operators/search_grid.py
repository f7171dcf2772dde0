"""The grid of keyword, region, date and page combinations that the keyword search must fetch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.functions.dates import parse_date
from cliptrail.functions.paths import prefixes_ending_in
from cliptrail.functions.text import first_group
from cliptrail.operators.frames import merge_counts, create_literal_df
from cliptrail.schemas import DATE, TEXT, build_schema

# A page is stored as <keyword>/<region>/keyword_search_<keyword>_<region>_<page>_<yyyyMMdd>.json.
PAGE_STEM = "keyword_search"
PAGE_SUFFIX = ".json"


def parse_page_path(path: Column) -> dict[str, Column]:
    """Extract `region` and `search_date` from a stored page's path, or null if it doesn't match."""
    pattern = r"_([^_/]+)_\d+_(\d{4})(\d\d)(\d\d)\.json\z"
    region, *date_parts = (first_group(path, pattern, group) for group in (1, 2, 3, 4))
    return {"region": region, "search_date": parse_date(F.concat_ws("-", *date_parts))}


@dataclass(frozen=True)
class SearchGrid:
    """The result pages expected for every keyword, and their storage prefix."""

    prefix: str
    regions: Sequence[str]
    days: Sequence[date]
    pages: int = 5

    def cells(self, keywords: DataFrame, objects: DataFrame) -> DataFrame:
        """Return every cell with its `path`, marked `stored` if any object path starts with it."""
        date_str = F.replace(F.col("search_date").cast("string"), F.lit("-"))
        file_stem = F.concat_ws(
            "_", F.lit(PAGE_STEM), "keyword", "region", "page", date_str
        )
        relative_path = F.concat_ws("/", "keyword", "region", file_stem)
        expected = (
            keywords.groupBy("keyword")
            .agg(F.min("keyword_pos").alias("keyword_pos"))
            .withColumn("region", F.explode(F.lit(list(self.regions))))
            .withColumn("search_date", F.explode(F.lit(list(self.days))))
            .withColumn("page", F.explode(F.lit(list(range(self.pages)))))
            .withColumn(
                "path", F.concat(F.lit(self.prefix), relative_path, F.lit(PAGE_SUFFIX))
            )
        )
        stored = (
            objects.filter(F.col("path").startswith(self.prefix))
            .select(
                F.explode(prefixes_ending_in(F.col("path"), PAGE_SUFFIX)).alias("path")
            )
            .distinct()
            .withColumn("found", F.lit(True))
        )
        return expected.join(stored, "path", "left").select(
            "keyword",
            "region",
            "search_date",
            "page",
            "keyword_pos",
            "path",
            F.col("found").isNotNull().alias("stored"),
        )

    def missing(self, keywords: DataFrame, objects: DataFrame) -> DataFrame:
        """Return the cells that are not stored yet."""
        return self.cells(keywords, objects).filter(~F.col("stored")).drop("stored")

    def progress(
        self, keywords: DataFrame, objects: DataFrame, max_cells: int
    ) -> DataFrame:
        """Count stored cells per region and date, and those left after a run of `max_cells`."""
        key_schema = build_schema(region=TEXT, search_date=DATE)
        counts = (
            self.cells(keywords, objects)
            .groupBy(*key_schema.names, "keyword")
            .agg(F.count_if("stored").alias("pages"))
            .groupBy(*key_schema.names)
            .agg(
                (F.count("*") * self.pages).alias("cells"),
                F.sum("pages").alias("stored"),
                F.count_if(F.col("pages") == self.pages).alias("keywords_complete"),
                F.count_if(F.col("pages") == 0).alias("keywords_untouched"),
            )
        )
        all_keys = create_literal_df(
            keywords.sparkSession, key_schema, list(product(self.regions, self.days))
        )
        num_to_fetch = F.least(F.lit(max_cells), F.col("cells") - F.col("stored"))
        num_done = F.col("stored") + num_to_fetch
        return merge_counts([counts, all_keys], key_schema.names).select(
            *key_schema.names,
            "cells",
            "stored",
            num_to_fetch.alias("taken"),
            num_done.alias("done"),
            (F.col("cells") - num_done).alias("remaining"),
            "keywords_complete",
            "keywords_untouched",
        )
