"""Run checkpointed pipeline stages over a corpus so that an interrupted run can resume.

Each stage attempt writes its own table under `<output>/<number>-<name>/`. An attempt is committed
once the `done.json` marker in that directory points to it, so tables are never overwritten, moved
or read while partially written.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from cliptrail.llm.tables import save
from cliptrail.storage import Location

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """Paths and row counts of a stage's input and output Parquet tables."""

    name: str
    source: str
    table: str
    rows_read: int
    rows_written: int


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> list[StageResult]:
    """Run the stages on the `documents` table in `data_dir`, skipping those committed in `output`.

    Raises ValueError if a committed stage was built from a different source table. Tables are
    identified by path only, so use a new `output` after modifying one in place.
    """
    source = (Location(spark, data_dir) / "documents.parquet").qualified()
    results = []
    for number, (name, stage) in enumerate(stages, 1):
        stage_dir = Location(spark, output) / f"{number}-{name}"
        commit_marker = stage_dir / "done.json"
        if not commit_marker.exists():
            docs = spark.read.parquet(source)
            table_path = (stage_dir / uuid.uuid4().hex).qualified()
            output_df = save(stage(spark, docs, data_dir), table_path)
            attempt = StageResult(
                name, source, table_path, docs.count(), output_df.count()
            )
            commit_marker.write_note(json.dumps(asdict(attempt)))
        result = StageResult(**json.loads(commit_marker.read_note()))
        if result.source != source:
            raise ValueError(
                f"{stage_dir.path} was made from {result.source}, not from {source}"
            )
        log.info("%s", result)
        results.append(result)
        source = result.table
    return results
