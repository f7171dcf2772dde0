"""Persist job progress so that an interrupted run can be resumed."""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cliptrail.operators.frames import project, create_literal_df
from cliptrail.storage import Location, StagingFolder

log = logging.getLogger(__name__)


class StageCheckpoints:
    """Tracks a run's completed stages in numbered checkpoint files. Only the latest file is read.

    A stage is skipped if the interrupted run completed it, the state it depends on is unchanged,
    and no earlier stage had to be rerun.
    """

    def __init__(self, folder: Location, resume: bool = True):
        checkpoints = [
            file for file in folder.children() if file.name.endswith(".json")
        ]
        self._folder = folder
        self._written = len(checkpoints)
        self._done = []
        self._earlier = json.loads(checkpoints[-1].read_note()) if checkpoints else []
        if not resume:
            self._forget_earlier()

    @property
    def finished_before(self) -> list[str]:
        """Names of the stages that the interrupted run completed and this run has not reached."""
        return [stage["stage"] for stage in self._earlier]

    def run(
        self,
        name: str,
        run_stage: Callable[[], object],
        get_state: Callable[[], object],
    ) -> object:
        """Run a stage and return its result, or reuse the result from the interrupted run.

        Both `run_stage` and `get_state` must return JSON values.
        """
        if self._earlier and self._earlier[0]["stage"] == name:
            if self._earlier[0]["state"] == get_state():
                log.info("%s: finished before the stop", name)
                self._done.append(self._earlier.pop(0))
                return self._done[-1]["result"]
        self._forget_earlier()
        result = run_stage()
        self._done.append({"stage": name, "result": result, "state": get_state()})
        self._write(self._done)
        return result

    def finish(self) -> None:
        """Mark the run complete so that the next run starts from the first stage."""
        self._write([])

    def _forget_earlier(self) -> None:
        if self._earlier:
            self._earlier = []
            self._write(self._done)

    def _write(self, stages: list[dict]) -> None:
        (self._folder / f"{self._written:08}.json").write_note(json.dumps(stages))
        self._written += 1


@dataclass(frozen=True)
class Backlog:
    """Batches of pending work, each stored as a Parquet table under `folder`."""

    folder: Location
    schema: StructType

    def unfinished(self) -> DataFrame:
        """Return the work that earlier runs started but did not finish. May contain duplicates."""
        if paths := [(entry / "rows").path for entry in self._open_entries()]:
            return self.folder.spark.read.schema(self.schema).parquet(*paths)
        return create_literal_df(self.folder.spark, self.schema)

    def add(self, df: DataFrame) -> StagingFolder:
        """Enqueue `df` as pending work for the next run."""
        entry = StagingFolder.inside(self.folder)
        project(df, self.schema).write.parquet((entry / "rows").path)
        (entry / "begun").make_folder()
        return entry

    @contextmanager
    def working_on(self, df: DataFrame) -> Iterator[Location]:
        """Replace the backlog with `df`, which stays pending until the block exits without error.

        Yields a staging folder for the block's temporary output, which is discarded with the batch.
        """
        previous_entries = self._open_entries()
        entry = self.add(df)
        for superseded in previous_entries:
            (superseded / "taken_over").make_folder()
        yield entry
        entry.discard()

    def _open_entries(self) -> list[Location]:
        started_entries = [
            entry for entry in self.folder.children() if (entry / "begun").exists()
        ]
        return [
            entry for entry in started_entries if not (entry / "taken_over").exists()
        ]
