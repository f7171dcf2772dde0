"""Task-side file I/O on storage shared by all executors."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa

from cliptrail.llm.blocks import list_column
from cliptrail.storage import get_task_file_system


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. Each task attempt must use a unique file name."""
    fs, path = get_task_file_system(uri)
    with fs.open_output_stream(f"{path}.open", compression=None) as sink:
        yield sink
    fs.move(f"{path}.open", path)


def stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, inferring compression from its extension."""
    fs, path = get_task_file_system(uri)
    return fs.open_input_stream(path)


def write_arrays(uri: str, arrays: Sequence[np.ndarray | pa.Array]) -> None:
    """Write arrays of any types and lengths as one Arrow file."""
    batch = pa.record_batch(
        {str(i): list_column(a, [0, len(a)]) for i, a in enumerate(arrays)}
    )
    with create(uri) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(uri: str) -> list[pa.Array]:
    """Load a `write_arrays` file, memory-mapping it on mounted storage and fetching it otherwise."""
    fs, path = get_task_file_system(uri, memory_map=True)
    with fs.open_input_file(path) as source:
        return [
            column.values for column in pa.ipc.open_file(source).get_batch(0).columns
        ]
