"""Access to a file system that is mounted on every node."""

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from pathlib import Path

from cliptrail.stores.connection import EPOCH, IO_BUFFER_BYTES, Entry

_MICROSECOND = timedelta(microseconds=1)


class MountedFiles:
    """A `Connection` backed by the operating system's file APIs."""

    def __init__(self, root: str):
        self._root = Path(root)

    def entries(self, folder: str) -> Iterator[Entry]:
        with os.scandir(self._root / folder) as children:
            for child in children:
                # A file may be renamed while its folder is being listed.
                with suppress(FileNotFoundError):
                    stat = child.stat()
                    modified_at = EPOCH + stat.st_mtime_ns // 1000 * _MICROSECOND
                    if child.is_dir():
                        yield Entry(f"{child.name}/", 0, modified_at)
                    elif child.is_file():
                        yield Entry(child.name, stat.st_size, modified_at)

    def read(self, path: str, offset: int = 0) -> Iterator[bytes]:
        with (self._root / path).open("rb", buffering=0) as source:
            source.seek(offset)
            while chunk := source.read(IO_BUFFER_BYTES):
                yield chunk

    def write(
        self, path: str, chunks: Iterable[bytes], modified_at: datetime | None
    ) -> None:
        with self._with_folders(path).open("xb") as target:
            target.writelines(chunks)
        if modified_at:
            os.utime(
                self._root / path,
                ns=((modified_at - EPOCH) // _MICROSECOND * 1000,) * 2,
            )

    def move(self, path: str, target: str) -> bool:
        if target_available := not os.path.lexists(self._root / target):
            (self._root / path).rename(self._with_folders(target))
        return target_available

    def close(self) -> None:
        """No-op: there are no resources to release."""

    def _with_folders(self, path: str) -> Path:
        full_path = self._root / path
        full_path.parent.mkdir(parents=True, exist_ok=True)
        return full_path
