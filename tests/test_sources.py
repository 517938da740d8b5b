from __future__ import annotations

import hashlib
from pathlib import Path
from types import SimpleNamespace

import pytest

from depotlens.operators.updates import add_column
from depotlens.sources import objects, workspace
from depotlens.sources.keyed import KeyedTable
from depotlens.sources.objects import compute_object_checksums, read_objects
from depotlens.sources.stored import StoredTable
from tests.plain import to_multiset, make_df

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, str(tmp_path / "a table"))
    table.append(make_df(spark, SCHEMA, [(1, "one")]), "first")
    return table


def test_append_matches_columns_by_name_and_is_idempotent(spark, table):
    for _ in range(2):
        table.append(make_df(spark, "name string, id int", [("two", 2)]), "second")
    table.append(make_df(spark, "id bigint", [(3,)]), "third")
    assert to_multiset(table.read()) == {(1, "one"): 1, (2, "two"): 1, (3, None): 1}


def test_append_rejects_unknown_column_until_added_to_schema(spark, table):
    extra_column_df = make_df(spark, "id bigint, weight double", [(2, 0.5)])
    with pytest.raises(ValueError, match="no column weight"):
        table.append(extra_column_df, "second")
    table.replace(add_column(table.read(), "weight", "double"))
    table.append(extra_column_df, "second")
    assert to_multiset(table.read()) == {(1, "one", None): 1, (2, None, 0.5): 1}


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "id", "if(id = 3, raise_error('stopped'), 'x') AS name"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, "second")
    assert to_multiset(table.read()) == {(1, "one"): 1}
    assert not table.holds("second")


def test_retry_after_failed_commit_does_not_duplicate_rows(spark, table, monkeypatch):
    batch_df = make_df(spark, SCHEMA, [(2, "two")])
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "_publish")
        table.append(batch_df, "second")
    assert table.read().count() == 1
    table.append(batch_df, "second")
    assert to_multiset(table.read()) == {(1, "one"): 1, (2, "two"): 1}


def test_replacing_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    old_folders = table.live_folders()
    table.replace(snapshot_df.selectExpr("id + 1 AS id", "name"), "second")
    assert to_multiset(table.read()) == {(2, "one"): 1}
    assert to_multiset(snapshot_df) == {(1, "one"): 1}
    assert set(old_folders).isdisjoint(table.live_folders())


def test_upserts_apply_in_order_and_ignore_replayed_epochs(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    expected = {}
    batches = [
        {1: "one"},
        {None: "a", 2: "b"},
        {},
        {None: "c", 1: None},
        {2: "d", 3: "e"},
    ]
    for epoch, updates in enumerate(batches):
        table.upsert(make_df(spark, SCHEMA, updates.items()), "stream", epoch)
        table.upsert(make_df(spark, SCHEMA, [(1, "replayed")]), "stream", 0)
        expected |= updates
        assert to_multiset(table.read()) == dict.fromkeys(expected.items(), 1)


def test_single_row_upsert_reads_and_rewrites_one_bucket(spark, tmp_path):
    initial_df = spark.range(800).selectExpr("id", "'a' AS name")
    KeyedTable(spark, str(tmp_path), "id", buckets=16).replace(initial_df)
    table = KeyedTable(spark, str(tmp_path), "id")
    update_df = make_df(spark, SCHEMA, [(7, "b")])
    old_folders = set(table.live_folders())
    assert (
        0
        < table.near(update_df.selectExpr("int(id) AS id")).filter("id % 7 = 0").count()
        < 20
    )
    table.upsert(update_df)
    assert len(old_folders) == 16 and len(old_folders - set(table.live_folders())) == 1
    assert to_multiset(table.read()) == {
        (key, "b" if key == 7 else "a"): 1 for key in range(800)
    }


def test_append_tolerates_unrelated_files_and_pruned_versions(spark, table):
    table.append(make_df(spark, SCHEMA, [(2, "two")]))
    Path(table.path, "_versions", "notes.txt").write_text("stray")
    Path(table.path, "_versions", "1.json").unlink()
    table.append(make_df(spark, SCHEMA, [(3, "three")]))
    assert (table.version(), table.read().count()) == (3, 3)


def test_concurrent_write_conflict_raises_without_losing_committed_batch(
    spark, table, monkeypatch
):
    original_write = table._write

    def write_after_concurrent_append(*args):
        StoredTable(spark, table.path).append(
            make_df(spark, SCHEMA, [(2, "fast")]), "fast"
        )
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_append)
    with pytest.raises(FileExistsError):
        table.append(make_df(spark, SCHEMA, [(3, "slow")]), "slow")
    assert to_multiset(table.read()) == {(1, "one"): 1, (2, "fast"): 1}


def test_reading_table_without_committed_version_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_objects_are_read_byte_for_byte(spark, tmp_path):
    contents = {
        "1.txt": "Été\r\n霧".encode(),
        "-2.txt": b"x" * 100_000,
        "notes.md": b"other",
    }
    contents |= {"empty.txt": b"", "_under score.txt": b"kept"}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert set(
        to_multiset(compute_object_checksums(spark, str(tmp_path), "*.txt"))
    ) == {
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
        if name.endswith(".txt")
    }


@pytest.mark.parametrize("listed_by_spark", [False, True])
def test_many_small_objects_are_read_into_few_partitions(
    spark, tmp_path, monkeypatch, listed_by_spark
):
    if listed_by_spark:
        monkeypatch.setattr(objects, "_MANY_FILES", 10_000, raising=False)
    folder = tmp_path / "100% full"
    (folder / "folder.txt").mkdir(parents=True)
    contents = {f"{n}.txt": f"Été\r\n{n}".encode() for n in range(1500)}
    contents |= {"empty.txt": b"", "_under score.txt": b"kept", ".dot.csv": b"too"}
    for name, content in (
        contents | {"1.txt.md": b"no", "folder.txt/in.txt": b"no"}
    ).items():
        (folder / name).write_bytes(content)
    objects_df = read_objects(spark, str(folder), "*.{txt,csv}")
    assert (
        objects_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    )
    assert (
        any(file.endswith(".txt") for file in objects_df.inputFiles())
        == listed_by_spark
    )
    assert to_multiset(objects_df.drop("path")) == {
        (n, len(c), c): 1 for n, c in contents.items()
    }
    assert (
        objects_df.filter("file_name = '7.txt'").first().path == f"file:{folder}/7.txt"
    )
    assert read_objects(spark, str(folder), "*.pdf").isEmpty()


def test_intermediates_use_checkpoint_dir_and_cleanup_keeps_other_files(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "_intermediates", {})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone else's").write_text("kept")
    materialized_df = workspace.materialize(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()]
    assert all(file.is_relative_to(checkpoint_dir) for file in files)
    workspace.delete_intermediates(spark)
    assert not any(file.exists() for file in files)
    assert (checkpoint_dir / "someone else's").exists()


def test_materialize_with_cleanup_deletes_only_its_own_intermediates(spark):
    materialized_dfs = [workspace.materialize(spark.range(3))]

    def compute():
        materialized_dfs.append(
            workspace.materialize(materialized_dfs[0].selectExpr("id + 1 AS id"))
        )
        return materialized_dfs[1]

    materialized_dfs.append(workspace.materialize_with_cleanup(compute))
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists()
        for df in materialized_dfs
    ]
    assert files_exist == [True, False, True]


def test_local_session_creates_and_reuses_default_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert workspace.get_shared_folder(session) == workspace.get_shared_folder(session)
    assert Path(checkpoint_dirs[-1]).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
