"""What a task can do with a store. Nothing here holds more than a page or a piece at a time."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple, Protocol

EPOCH = datetime(1970, 1, 1)
IO_BUFFER_BYTES = 1 << 20


class Entry(NamedTuple):
    """A file, or a folder if its name ends in a slash. The time is UTC without a zone."""

    name: str
    length: int
    modified_at: datetime


class Connection(Protocol):
    """Paths are relative to the store's root, and failures are `OSError`s.

    One listing, one read and one write can be under way at a time.
    """

    def entries(self, folder: str) -> Iterator[Entry]:
        """A folder's entries in no particular order, fetched as they are consumed."""

    def read(self, path: str, start: int = 0) -> Iterator[bytes]:
        """A file from `start` to its end, in pieces."""

    def write(
        self, path: str, pieces: Iterable[bytes], modified_at: datetime | None
    ) -> None:
        """Make a new file, and the folders above it."""

    def move(self, path: str, target: str) -> bool:
        """Rename a file, unless the target exists."""

    def close(self) -> None:
        """Free whatever the connection holds."""


class Digest:
    """The length and SHA-256 of the bytes seen so far."""

    def __init__(self, pieces: Iterable[bytes] = ()):
        self._length, self._state = 0, hashlib.sha256()
        for piece in pieces:
            self.add(piece)

    def add(self, piece: bytes) -> bytes:
        self._length += len(piece)
        self._state.update(piece)
        return piece

    def cells(self) -> dict[str, object]:
        return {"length": self._length, "sha256": self._state.hexdigest()}


def write_file_atomically(
    files: Connection,
    path: str,
    pieces: Iterable[bytes],
    drafts: str,
    modified_at: datetime | None,
) -> Digest:
    """Write a file in the folder `drafts`, read it back, and only then move it to `path`.

    So it appears whole or not at all. An existing file is never replaced: with the same bytes, as
    after a repeated task, it counts as delivered, and with others it is an error.
    """
    if "\0" in path or {"", ".", ".."} & {*path.split("/")}:
        raise OSError(f"{path!r} names no file below the store's root")
    draft = f"{drafts}/{uuid.uuid4().hex}"
    sent = Digest()
    files.write(draft, map(sent.add, pieces), modified_at)
    if Digest(files.read(draft)).cells() != sent.cells():
        raise OSError("the file reads back with other bytes than were written")
    if not files.move(draft, path) and Digest(files.read(path)).cells() != sent.cells():
        raise FileExistsError("a file with other bytes is already there")
    return sent
