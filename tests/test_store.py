from __future__ import annotations

from types import SimpleNamespace

import pytest

from casewatch.scratch import as_table, materialize, get_shared_folder
from casewatch.sources.store import Table
from tests.builders import rows, write_csv

NUMBERS = Table("numbers", "id bigint, tens int", ("id",), {"tens": "id DIV 10"})
OTHERS = Table("others", "id bigint")


def test_multi_table_commits_are_atomic_and_old_snapshots_stay_readable(spark, store):
    with store.commit() as changes:
        changes.append(NUMBERS, spark.range(9, 11))
        changes.append(OTHERS, spark.range(1))
        assert changes.read(NUMBERS).count() == 2
        assert store.read(NUMBERS).isEmpty()
    with store.commit() as changes:
        changes.replace(NUMBERS, spark.range(20, 21))
        changes.drop(OTHERS.name)

    assert rows(store.read(NUMBERS)) == [(20, 2)]
    assert not store.snapshot().has(OTHERS)
    assert rows(store.snapshot(1).read(NUMBERS)) == [(9, 0), (10, 1)]


def test_failed_job_rolls_back_and_deletes_its_files(spark, store, tmp_path):
    with pytest.raises(KeyboardInterrupt), store.commit() as changes:
        changes.append(NUMBERS, spark.range(3))
        raise KeyboardInterrupt
    assert store.version() == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_reads_ignore_uncommitted_files(spark, store):
    with store.commit() as changes:
        changes.append(OTHERS, spark.range(1))
    spark.range(5, 9).write.parquet(store.root.child("others/write=killed"))
    assert rows(store.read(OTHERS)) == [(0,)]


def test_concurrent_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(
        RuntimeError, match="another job"
    ), store.commit() as slow_writer:
        slow_writer.append(OTHERS, spark.range(1))
        with store.commit() as fast_writer:
            fast_writer.append(OTHERS, spark.range(1, 2))
    assert rows(store.read(OTHERS)) == [(1,)]


def test_rollback_preserves_files_reused_by_concurrent_commit(spark, store):
    with pytest.raises(RuntimeError, match="another job"), store.commit(
        "same"
    ) as slow_writer:
        slow_writer.append(OTHERS, spark.range(1))
        with store.commit("same") as fast_writer:
            fast_writer.append(OTHERS, spark.range(1))
    assert rows(store.read(OTHERS)) == [(0,)]


def test_partial_write_from_killed_job_is_neither_read_nor_deleted(
    spark, store, tmp_path
):
    partial_file = write_csv(
        tmp_path, "store/others/write=1-same/part-0.parquet", "cut off"
    )
    with store.commit("same") as changes:
        changes.append(OTHERS, spark.range(1))
    assert rows(store.read(OTHERS)) == [(0,)] and partial_file.exists()


def test_version_increments_on_each_commit(store):
    for version in range(10):
        assert store.version() == version
        with store.commit() as changes:
            changes.create(OTHERS)


def test_replace_keys_rewrites_only_affected_files(spark, store):
    with store.commit() as changes:
        changes.append(NUMBERS, spark.range(30))
    with store.commit() as changes:
        changes.replace_keys(NUMBERS, spark.range(12, 14), spark.range(13, 14))
    assert rows(store.read(NUMBERS), "id") == [(n,) for n in range(30) if n != 12]
    rewritten_df = store.snapshot().read_beyond(NUMBERS, store.snapshot(1))
    assert set(rows(rewritten_df, "tens")) == {(1,)}


def test_checkpoints_are_written_to_configured_directory(spark, scratch):
    assert materialize(spark.range(3)).count() == as_table(spark.range(3)).count() == 3
    assert list(scratch.glob("*/rdd-*/part-*"))
    assert list(scratch.glob("table-*/*.parquet"))


def test_cluster_session_requires_checkpoint_directory():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
