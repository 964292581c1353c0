from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.operators.estimates import scanned_bytes
from tallyhouse.operators.frames import create_small_df
from tallyhouse.operators.merge import SchemaChangeError
from tallyhouse.storage.files import Location
from tallyhouse.storage.maintenance import compact_tables, find_superseded_folders
from tallyhouse.storage.scratch import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    get_shared_folder,
)
from tallyhouse.storage.store import MissingTableError
from tests.comparing import rows_of

TABLE = "core.things"


@pytest.fixture
def things(spark):
    return lambda **text_by_id: create_small_df(
        spark, text_by_id.items(), "id string, text string"
    )


def test_transaction_commits_tables_and_marks_atomically(store, things):
    with store.transaction() as transaction:
        transaction.replace(TABLE, things(a="one"))
        transaction.replace("core.others", things(b="two"))
        transaction.marks["batch"] = 1
        assert rows_of(transaction.read(TABLE)) == [("a", "one")]
        assert list(store.snapshot()) == []

    assert list(store.snapshot()) == ["core.others", TABLE]
    assert store.snapshot().marks == {"batch": 1}


def test_failed_write_aborts_transaction(store, things):
    store.replace(TABLE, things(a="old"))
    with pytest.raises(
        Exception, match="disk full"
    ), store.transaction() as transaction:
        transaction.upsert(TABLE, things(a="new"), ["id"])
        transaction.replace(
            "core.others",
            things(b="x").selectExpr("string(raise_error('disk full')) as id"),
        )

    assert list(store.snapshot()) == [TABLE]
    assert rows_of(store.read(TABLE)) == [("a", "old")]


def test_snapshot_is_isolated_when_table_is_overwritten_from_itself(store, things):
    store.replace(TABLE, things(a="old"))
    old_snapshot = store.snapshot()
    store.replace(TABLE, store.read(TABLE).selectExpr("id", "upper(text) as text"))
    assert rows_of(old_snapshot.read(TABLE)) == [("a", "old")]
    assert rows_of(store.read(TABLE)) == [("a", "OLD")]


def test_concurrent_write_conflict_rejects_later_commit(store, things):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.replace(TABLE, things(a="slower"))
        store.replace(TABLE, things(a="faster"))
    assert rows_of(store.read(TABLE)) == [("a", "faster")]


@pytest.mark.parametrize(
    ("merges", "folders"), [(False, 5), (True, 1)], ids=["kept beside", "merged in"]
)
def test_upsert_updates_inserts_and_deletes_rows(store, things, merges, folders):
    expected = dict(a="0", b="0", c="0")
    store.replace(TABLE, things(**expected))

    for updates, deleted_ids in [
        (dict(b="1", d="1"), ""),
        (dict(b="2"), "ad"),
        ({}, ""),
        (dict(a="3"), "x"),
    ]:
        scope_df = (
            things(**updates, **dict.fromkeys(deleted_ids)).select("id")
            if deleted_ids
            else None
        )
        with store.transaction() as transaction:
            written_df = transaction.upsert(
                TABLE, things(**updates).select("text", "id"), ["id"], scope_df
            )
        expected = {
            key: text
            for key, text in (expected | updates).items()
            if key not in deleted_ids
        }
        assert dict(rows_of(written_df)) == updates
        if merges:
            compact_tables(store)
        assert rows_of(store.read(TABLE)) == sorted(expected.items())
    assert len(store.snapshot().folders(TABLE)) == folders


def test_upsert_does_not_rewrite_existing_data(spark, store):
    store.replace(TABLE, spark.range(10).selectExpr("id", "0 as version"))
    for version, row_count in enumerate((10_000, 1, 1), start=1):
        previous_folders = store.snapshot().folders(TABLE)
        with store.transaction() as transaction:
            transaction.upsert(
                TABLE,
                spark.range(row_count).selectExpr("id", f"{version} as version"),
                ["id"],
            )
        *retained_folders, new_folder = store.snapshot().folders(TABLE)
        assert (
            retained_folders == previous_folders
            and spark.read.parquet(new_folder).count() == row_count
        )
    assert rows_of(store.read(TABLE).groupBy("version").count()) == [(1, 9_999), (3, 1)]


def test_appended_folders_are_merged_only_by_compaction(store, things):
    store.replace("core.others", things(z="whole"))
    for key in "abcd":
        with store.transaction() as transaction:
            assert rows_of(transaction.append(TABLE, things(**{key: "x"}))) == [
                (key, "x")
            ]
    assert len(store.snapshot().folders(TABLE)) == 4

    assert compact_tables(store) == [TABLE]
    assert rows_of(store.read(TABLE)) == [(key, "x") for key in "abcd"]
    assert len(store.snapshot().folders(TABLE)) == 1


def test_schema_or_merge_key_mismatch_fails_before_writing(store, things, tmp_path):
    with store.transaction() as transaction:
        transaction.replace(TABLE, things(a="one"))
        transaction.upsert(TABLE, things(a="two"), ["id"])
        files_before = set(tmp_path.rglob("*"))
        with pytest.raises(SchemaChangeError):
            transaction.append(TABLE, things(a="x").drop("text"))
        with pytest.raises(SchemaChangeError):
            transaction.upsert(
                TABLE, things(a="x").selectExpr("*", "1 as extra"), ["id"]
            )
        with pytest.raises(ValueError, match="is merged by"):
            transaction.upsert(TABLE, things(a="x"), ["text"])
        assert set(tmp_path.rglob("*")) == files_before


def test_superseded_folders_exclude_retained_and_uncommitted_versions(store, things):
    assert find_superseded_folders(store) == []
    store.replace(TABLE, things(a="first"))
    first_version_folders = store.snapshot().folders(TABLE)
    with store.transaction() as transaction:
        transaction.replace_split(
            TABLE, "quarantine.things", things(a=None, b="faulty"), "text"
        )

    with store.transaction() as transaction:
        transaction.replace(TABLE, things(a="unpublished"))
        assert find_superseded_folders(store) == first_version_folders
        assert find_superseded_folders(store, kept_versions=2) == []


def test_replace_text_overwrites_file_and_leaves_no_temp_file(spark, tmp_path):
    file = Location(spark, str(tmp_path / "notes" / "latest.txt"))
    for text in ("a longer first text", "second"):
        file.replace_text(text)
        assert file.read_text() == text
    assert [path.name for path in tmp_path.glob("notes/[!.]*")] == ["latest.txt"]


def test_only_created_tables_can_be_read(store, things):
    with pytest.raises(MissingTableError, match=TABLE):
        store.read(TABLE)
    with store.transaction() as transaction:
        transaction.create(TABLE, things().schema)
    assert store.read(TABLE).columns == ["id", "text"]
    assert store.read(TABLE).isEmpty()


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
        assert scratch_df.count() == 3
    assert not file.exists()


def test_cluster_requires_configured_checkpoint_folder():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_ascending_ids_compress_to_less_than_one_byte_per_row(spark, store):
    ids_df = store.replace(TABLE, spark.range(10**9, 10**9 + 300_000, 3, 1))
    assert scanned_bytes(ids_df) < ids_df.count() == 100_000
