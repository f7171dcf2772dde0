"""Tests for folder mirroring, using synthetic files."""

import os
from hashlib import sha256

import pytest

from cliptrail.plans import mirror
from cliptrail.plans.mirror import mirror_folders
from cliptrail.stores.tasks import Store
from tests.helpers import (
    assert_rows,
    read_file_tree,
    measure_peak_memory,
    stopped_at,
    write_files,
)

NEW, PARTLY, OTHER = (f"raw/2025-01-06/2025-01-0{day}/" for day in (6, 7, 8))


@pytest.fixture
def roots(tmp_path):
    return tmp_path / "source", tmp_path / "mirror"


def test_recursively_copies_only_missing_recent_folders(spark, roots, uri_of):
    source, target = roots
    names = ["1.json", "_hidden", ".dot/deep/a b[한]*%20"]
    copied = {NEW + name: b"\xff" * size for size, name in enumerate(names)}
    copied |= {
        "raw/x/2023-10-01/big": os.urandom(3 << 20),
        "raw/x/undated/1": b"text sorts late",
    }
    skipped = dict.fromkeys(
        [f"{PARTLY}2", f"{OTHER}1", "raw/x/2023-09-30/1", "raw/x/loose"], b"left"
    )
    existing = {f"{PARTLY}1": b"the mirror's own", "only/in/mirror/1": b""}
    write_files(source, source_files := copied | skipped | {f"{PARTLY}1": b"differs"})
    write_files(target, existing)
    (target / OTHER).mkdir()
    os.utime(source / NEW / "1.json", (86_400, 86_400))

    def make_report_rows(files, action):
        return [
            (path, action, len(data), sha256(data).hexdigest())
            for path, data in files.items()
        ]

    other_rows = [(path, "left", None, None) for path in skipped] + make_report_rows(
        existing, "present"
    )[:1]
    for action in ("copied", "present"):
        report_df = mirror_folders(spark, uri_of(source), uri_of(target))
        assert_rows(
            report_df,
            "path action length sha256",
            make_report_rows(copied, action) + other_rows,
        )
        assert (read_file_tree(source), read_file_tree(target)) == (
            source_files,
            existing | copied,
        )
    assert (target / NEW / "1.json").stat().st_mtime == 86_400


def test_failed_file_is_reported_and_retried_on_next_run(
    spark, roots, uri_of, monkeypatch
):
    source, target = roots
    files = {f"{NEW}1": b"1", f"{NEW}2": b"2", f"{OTHER}3": b"3"}
    original_plan = mirror._plan
    write_files(source, files)

    def delete_file_then_plan(*args):
        (source / NEW / "2").unlink()
        monkeypatch.undo()
        return original_plan(*args)

    monkeypatch.setattr(mirror, "_plan", delete_file_then_plan)
    report_df = mirror_folders(spark, uri_of(source), uri_of(target))
    assert_rows(
        report_df.dropna(subset="error"),
        "path action length",
        [(f"{NEW}2", "left", None)],
    )
    assert sorted(read_file_tree(target / "raw").values()) == [b"1", b"3"]

    write_files(source, files | {f"{OTHER}later": b"4"})
    report_df = mirror_folders(
        spark, uri_of(source), uri_of(target), digest_present=False
    )
    expected = [("present", 1), ("copied", 1), ("present", 1), ("left", None)]
    assert [
        (row.action, row.length) for row in report_df.orderBy("path").collect()
    ] == expected


def test_interrupted_copy_resumes_once_regardless_of_start_date(spark, roots):
    source, target = roots
    write_files(source, {f"{NEW}1": b"1", f"{NEW}2": b"2"})
    with stopped_at(mirror, "deal_by_size"):
        mirror_folders(spark, str(source), str(target))
    write_files(target, {f"{NEW}1": b"1"})
    report_df = mirror_folders(spark, str(source), str(target), since="2030")
    assert_rows(report_df, "action", [("present",), ("copied",)])
    write_files(source, {f"{NEW}3": b"3"})
    assert (
        mirror_folders(spark, str(source), str(target))
        .filter("action = 'copied'")
        .isEmpty()
    )


def test_copy_streams_file_with_bounded_memory(spark, roots, uri_of):
    write_files(roots[0], {"big": b""})
    os.truncate(roots[0] / "big", 64 << 20)
    stores = [Store.at(spark, uri_of(root)) for root in roots]
    copy_plan = [{"path": "big", "action": "copied", "modified_at": None}]
    for _ in ("first attempt", "repeated task"):
        (row,), peak = measure_peak_memory(
            lambda: list(mirror._copy_files(copy_plan, *stores, "drafts"))
        )
        assert (row["length"], row.get("error")) == (64 << 20, None) and peak < 8 << 20


def test_rejects_target_inside_source_and_missing_source(spark, roots):
    source, target = map(str, roots)
    with pytest.raises(ValueError, match="contain"):
        mirror_folders(spark, source, f"{source}/copy")
    with pytest.raises(FileNotFoundError):
        mirror_folders(spark, source, target)
