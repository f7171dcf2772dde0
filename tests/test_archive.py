"""All test files are synthetic, and some chunks are intentionally corrupted."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cliptrail.plans import archive
from cliptrail.sources.files import (
    CHUNK_BYTES,
    MAX_FILE_BYTES,
    _read_chunks,
    read_folder,
)
from cliptrail.stores.tasks import Store
from tests.helpers import assert_rows, read_file_tree, measure_peak_memory, write_files

FILE_SIZES = (0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 70 * CHUNK_BYTES + 5)


def test_round_trip_preserves_content_and_mtime_for_any_file_size(
    workspace, tmp_path, uri_of
):
    files = {f"raw/_{size}": os.urandom(size) for size in FILE_SIZES}
    write_files(tmp_path, files)
    os.utime(tmp_path / "raw/_1", (86_400, 86_400))
    archive.pack_files(workspace, uri_of(tmp_path / "raw"))
    assert workspace.file_archive.read().agg(F.max(F.length("content"))).first() == (
        CHUNK_BYTES,
    )
    expected = [
        (f"archive/{path}", len(data), sha256(data).hexdigest(), None)
        for path, data in files.items()
    ]
    restore_report = archive.unpack_files(workspace, uri_of(tmp_path / "out"))
    for report in (archive.verify_files(workspace), restore_report):
        assert_rows(report, "name length sha256 error", expected)
    assert read_file_tree(tmp_path / "out") == files
    assert_rows(archive.read_archived_files(workspace), "path content", files.items())
    assert (tmp_path / "out/raw/_1").stat().st_mtime == 86_400


def test_repacking_shorter_file_from_another_day_removes_stale_chunks(
    workspace, tmp_path
):
    for content, mtime in [(b"x" * 5 * CHUNK_BYTES, 86_400), (b"short", 10 * 86_400)]:
        write_files(tmp_path, {"raw/a": content})
        os.utime(tmp_path / "raw/a", (mtime, mtime))
        archive.pack_files(workspace, str(tmp_path / "raw"))
    assert_rows(
        workspace.file_archive.read(), "chunk last content", [(0, True, b"short")]
    )


def test_unpack_reports_corrupt_files_and_prevents_overwrite_and_path_traversal(
    workspace, tmp_path
):
    names = ["changed", "gap", "cut", "taken", "escaping", "sound"]
    write_files(
        tmp_path, {f"raw/{name}": os.urandom(3 * CHUNK_BYTES) for name in names}
    )
    archive.pack_files(workspace, str(tmp_path / "raw"), prefix="")
    table = workspace.file_archive
    table.update(F.expr("name = 'raw/changed' AND chunk = 2"), {"content": F.lit(b"?")})
    table.update(F.expr("name = 'raw/escaping'"), {"name": F.lit("../escaped")})
    table.delete(F.expr("name = 'raw/gap' AND chunk = 1 OR name = 'raw/cut' AND last"))
    write_files(tmp_path, {"out/raw/taken": b"mine"})
    report = archive.unpack_files(workspace, str(tmp_path / "out"), prefix="")
    assert dict(report.select("name", "error").collect()) == {
        "raw/changed": "chunk 2 is missing or damaged",
        "raw/gap": "chunk 1 is missing or damaged",
        "raw/cut": "the last chunk is missing",
        "raw/taken": "a file with other bytes is already there",
        "../escaped": "'../escaped' names no file below the store's root",
        "raw/sound": None,
    }
    intact_content = (tmp_path / "raw/sound").read_bytes()
    assert read_file_tree(tmp_path / "out") == {
        "raw/taken": b"mine",
        "raw/sound": intact_content,
    }
    with pytest.raises(Exception, match="raw/gap: chunk 1"):
        archive.read_archived_files(workspace, prefix="raw/g").collect()


def test_read_and_restore_stream_with_bounded_memory(spark, tmp_path):
    write_files(tmp_path, {"raw/big": b""})
    os.truncate(tmp_path / "raw/big", 128 << 20)
    source, target = (Store.at(spark, str(tmp_path / name)) for name in ("raw", "out"))
    file = {"path": "raw/big", "name": "big", "content_type": None, "modified_at": None}
    round_trip = archive._restore_files(
        _read_chunks([file], source), target, "", "drafts"
    )
    (row,), peak_bytes = measure_peak_memory(lambda: list(round_trip))
    assert (
        row["length"] == (tmp_path / "out/big").stat().st_size == 128 << 20
        and peak_bytes < 8 << 20
    )


def test_oversized_file_is_reported_without_being_read(spark, tmp_path):
    write_files(tmp_path, {"raw/sparse": b""})
    os.truncate(tmp_path / "raw/sparse", MAX_FILE_BYTES + 1)
    with pytest.raises(Exception, match="raw/sparse: too large"):
        read_folder(spark, str(tmp_path / "raw")).collect()
