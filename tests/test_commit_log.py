"""Test concurrent publishing to one output and lookup of its current version."""

import threading
from pathlib import Path

import pytest

from creditloom.session import run_for_each_key
from creditloom.sources.commit_log import CommitLog
from creditloom.sources.storage import Folder, Outputs


@pytest.fixture(params=["local", "mounted"])
def folder(request, spark, tmp_path):
    """Return a local folder or a Hadoop ViewFS mount, which uses rename-based publishing."""
    if request.param == "local":
        return Folder(spark, str(tmp_path))
    mount_table = f"t{abs(hash(tmp_path))}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri())
    return Folder(spark, f"viewfs://{mount_table}/out")


def test_create_once_does_not_overwrite_or_leave_temp_files(folder, tmp_path):
    assert [folder.create_once("a/b", content) for content in (b"one", b"two")] == [
        True,
        False,
    ]
    assert folder.read_bytes("a/b") == b"one"
    assert not list(tmp_path.rglob("*.draft"))


def test_concurrent_publishers_get_distinct_versions(spark, outputs):
    barrier = threading.Barrier(8)

    def publish(writer_id):
        barrier.wait()
        with outputs.publish("state") as version:
            version.write_bytes("writer", bytes([writer_id]))
            barrier.wait()
        return version.name

    versions = run_for_each_key(spark, range(8), publish)
    assert sorted(versions.values()) == [
        f"v{version_no:06d}" for version_no in range(1, 9)
    ]
    assert {
        version.read_bytes("writer")[0]: version.name
        for version in outputs.history("state")
    } == versions


def test_last_committed_version_is_current_and_uncommitted_is_ignored(folder):
    outputs = Outputs(folder)
    with outputs.publish("state") as slow_version:
        with outputs.publish("state") as fast_version:
            assert not outputs.has("state")
        assert outputs.current("state") == fast_version
    with pytest.raises(InterruptedError), outputs.publish("state") as aborted_version:
        aborted_version.write_bytes("_SUCCESS", b"")
        raise InterruptedError
    assert outputs.history("state") == [fast_version, slow_version]


def test_conflicting_commit_retries_against_latest_commit(folder):
    commits, seen_notes = CommitLog(folder), []

    def increment_with_conflict(previous_commit):
        seen_notes.append(previous_commit and previous_commit.note)
        if len(seen_notes) == 1:
            commits.commit(commits.claim(), lambda _: 10)
        return (previous_commit.note if previous_commit else 0) + 1

    assert commits.commit(commits.claim(), increment_with_conflict).number == 2
    assert seen_notes == [None, 10]
    assert [commit.note for commit in commits.newest_first()] == [11, 10]


def test_current_version_lookup_uses_few_probes_and_no_listing(outputs, monkeypatch):
    commits = CommitLog(outputs.folder / "state")
    original_has = Folder.has
    probes = []
    for commit_no in range(1, 101):
        assert commits.commit(commits.claim(), lambda _: None).number == commit_no
    monkeypatch.setattr(Folder, "matches", pytest.fail)
    monkeypatch.setattr(
        Folder, "has", lambda *args: probes.append(args) or original_has(*args)
    )
    assert Path(outputs.current("state").path).name == "v000100"
    assert len(probes) <= 14
