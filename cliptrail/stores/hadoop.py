"""Access to any Hadoop-compatible store, using the session's configuration and credentials.

A Python task cannot call into its executor's JVM, so it launches a small JVM subprocess on Spark's
classpath and communicates with it over stdin and stdout.
"""

import io
import os
import struct
import subprocess
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from importlib import resources
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from cliptrail.stores.connection import EPOCH, IO_BUFFER_BYTES, Entry

LISTING_PAGE_SIZE = 1000

_JVM_OPTIONS = ("-Xmx512m", "-XX:+UseSerialGC", "-XX:-UsePerfData", "-Xlog:disable")
_ANSWER, _ENTRY = ">bi", ">qqi"
_ERRORS_BY_CODE = {1: FileNotFoundError, 2: OSError}
_MILLISECOND = timedelta(milliseconds=1)


@dataclass(frozen=True)
class HadoopAccess:
    """The helper source, classpath and session Hadoop configuration a task uses to open a store."""

    program: bytes = field(repr=False)
    class_path: tuple[str, ...]
    settings: bytes = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession) -> "HadoopAccess":
        java = spark._jvm.java
        conf_buffer = java.io.ByteArrayOutputStream()
        spark._jsparkSession.sessionState().newHadoopConf().write(
            java.io.DataOutputStream(conf_buffer)
        )
        extra_jars = (
            urlsplit(jar).path for jar in spark.conf.get("spark.jars", "").split(",")
        )
        return cls(
            resources.files(__package__).joinpath("HadoopFiles.java").read_bytes(),
            (java.lang.System.getProperty("java.class.path"), *extra_jars),
            zlib.compress(conf_buffer.toByteArray()),
        )

    def launch(self) -> subprocess.Popen:
        """Start the JVM subprocess. On executors, extra JARs are found in the working directory."""
        java_home = os.environ.get("JAVA_HOME")
        class_path = filter(None, [os.environ.get("CLASSPATH"), *self.class_path, "*"])
        read_fd, write_fd = os.pipe()
        command = [f"{java_home}/bin/java" if java_home else "java", *_JVM_OPTIONS]
        command += [
            "-cp",
            os.pathsep.join(class_path),
            "org.codehaus.janino.SimpleCompiler",
        ]
        command += [f"/dev/fd/{read_fd}", "HadoopFiles"]
        with open(read_fd, "rb"), open(write_fd, "wb") as program_pipe:
            pipes = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE}
            process = subprocess.Popen(command, pass_fds=[read_fd], **pipes)
            program_pipe.write(self.program)
        return process


class HadoopFiles:
    """A `Connection` backed by Hadoop. Listings are paginated if the store supports it."""

    def __init__(self, root: str, access: HadoopAccess):
        self._child = access.launch()
        try:
            self._call("connect", root, zlib.decompress(access.settings))
        except OSError:
            self.close()
            raise

    def entries(self, folder: str) -> Iterator[Entry]:
        self._call("list", folder)
        while response := self._call("page", value=LISTING_PAGE_SIZE):
            page = io.BytesIO(response)
            while header := page.read(struct.calcsize(_ENTRY)):
                length, mtime_ms, name_length = struct.unpack(_ENTRY, header)
                yield Entry(
                    page.read(name_length).decode(),
                    length,
                    EPOCH + mtime_ms * _MILLISECOND,
                )

    def read(self, path: str, offset: int = 0) -> Iterator[bytes]:
        self._call("open", path, offset)
        while chunk := self._call("read", value=IO_BUFFER_BYTES):
            yield chunk

    def write(
        self, path: str, chunks: Iterable[bytes], modified_at: datetime | None
    ) -> None:
        self._call("create", path)
        try:
            for chunk in chunks:
                self._call("write", value=chunk)
        finally:
            self._call("finish")
        if modified_at:
            self._call("touch", path, (modified_at - EPOCH) // _MILLISECOND)

    def move(self, path: str, target: str) -> bool:
        return any(self._call("move", path, target))

    def close(self) -> None:
        self._child.communicate()

    def _call(
        self, command: str, path: str = "", value: bytes | str | int = b""
    ) -> bytes:
        """Send a command to the subprocess and return its response.

        If the subprocess dies, raises `RuntimeError`, as callers treat `OSError` as a per-file error.
        """
        try:
            for part in (command, path, value):
                data = part if isinstance(part, bytes) else str(part).encode()
                self._child.stdin.writelines([len(data).to_bytes(4), data])
            self._child.stdin.flush()
            status, size = self._receive(_ANSWER)
            (result,) = self._receive(f"{size}s")
        except (BrokenPipeError, struct.error) as error:
            raise RuntimeError(
                "the store's helper ended; see the executor's log"
            ) from error
        if status:
            raise _ERRORS_BY_CODE[status](result.decode())
        return result

    def _receive(self, layout: str) -> tuple:
        return struct.unpack(layout, self._child.stdout.read(struct.calcsize(layout)))
