"""Incrementally backfill missing pages of the keyword search grid."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cliptrail.operators.search_grid import SearchGrid
from cliptrail.scratch import materialize

DEFAULT_FETCH_LIMIT = 5


def backfill_keywords(
    keywords: DataFrame,
    objects: DataFrame,
    fetch: Callable[[DataFrame], None],
    prefix: str,
    region: str,
    day: date,
    budget: int = DEFAULT_FETCH_LIMIT,
) -> DataFrame:
    """Fetch and return the first `budget` grid cells missing from the `objects` listing.

    `fetch` should write each cell to its `path`, so a run with a refreshed listing skips it. Every
    returned row includes the number of cells `done` and `remaining` after this run.
    """
    cells = materialize(SearchGrid(prefix, [region], [day]).cells(keywords, objects))
    total_count, stored_count = cells.agg(F.count("*"), F.count_if("stored")).first()
    done_count = min(total_count, stored_count + budget)
    sort_keys = ["keyword_pos", "page"]
    cells_to_fetch = (
        cells.filter(~F.col("stored"))
        .drop("stored")
        .orderBy(*sort_keys)
        .limit(budget)
        .withColumn(
            "pos",
            F.row_number().over(Window.partitionBy("region").orderBy(*sort_keys)) - 1,
        )
    )
    if done_count > stored_count:
        fetch(cells_to_fetch)
    return cells_to_fetch.select(
        "pos",
        "keyword_pos",
        "keyword",
        "page",
        "path",
        F.lit(done_count).cast("long").alias("done"),
        F.lit(total_count - done_count).cast("long").alias("remaining"),
    )
