import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from orderloom.schemas import BIGINT, TEXT, schema
from orderloom.session import shared_folder
from orderloom.sources import snapshots
from orderloom.sources.snapshots import (
    Append,
    Attach,
    Export,
    Replace,
    Snapshot,
    Upsert,
)
from tests.support import (
    assert_same_rows,
    local_path,
    stop_before_commit,
    table,
    write_files,
)

COLUMNS = schema(id=BIGINT, text=TEXT)


def test_empty_location_has_version_zero_and_no_tables(spark, location):
    snapshot = Snapshot.latest(spark, location)
    assert (
        snapshot.version == 0 and snapshot.read("t", or_empty=COLUMNS).collect() == []
    )
    with pytest.raises(FileNotFoundError):
        snapshot.read("t")


def test_commit_updates_tables_and_state_atomically(spark, tmp_path):
    location = str(tmp_path / "odd [name] {1}")
    old_df = table(spark, COLUMNS, [(1, "old")])
    new_df = table(spark, COLUMNS, [(2, "new")])
    first = Snapshot.latest(spark, location).commit(
        {"a": Replace(old_df), "b": Append(old_df)}, mark=1
    )
    with stop_before_commit():
        first.commit({"a": Replace(new_df), "b": Append(new_df)}, mark=2)
    assert Snapshot.latest(spark, location) == first

    second = first.commit({"a": Replace(new_df), "b": Append(new_df)}, mark=2)
    assert Snapshot.latest(spark, location) == second and second.state == {"mark": 2}
    assert_same_rows(second.read("a"), new_df)
    assert_same_rows(second.read("b"), old_df.union(new_df))
    assert_same_rows(first.read("a"), old_df)


def test_commit_on_stale_snapshot_is_rejected(spark, location):
    stale_snapshot = Snapshot.latest(spark, location)
    stale_snapshot.commit({}, writer="first")
    with pytest.raises(FileExistsError):
        stale_snapshot.commit({}, writer="second")
    assert Snapshot.latest(spark, location).state == {"writer": "first"}


def test_latest_commit_is_found_in_nested_commit_folders(spark, location):
    initial = Snapshot.latest(spark, location)
    for version in (0, 98, 99, 100, 9_999, 123_456_789):
        latest = replace(initial, version=version).commit({})
        assert Snapshot.latest(spark, location) == latest
    commits_dir = Path(location, "commits")
    assert (commits_dir / "0123/45/67/90.json").exists()
    # A writer can crash after creating its commit folder, leaving the folder empty.
    (commits_dir / "0123/46/00").mkdir(parents=True)
    assert Snapshot.latest(spark, location) == latest


def test_upserts_are_compacted_into_base_table_at_size_ratio_threshold(
    spark, location, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_SMALL_FOLDERS", 2)
    sizes = {"small": 10, "large": 100_000}
    tables = {name: Replace(spark.range(size)) for name, size in sizes.items()}
    first = latest = Snapshot.latest(spark, location).commit(tables)
    for step in range(3):
        latest = latest.commit(
            dict.fromkeys(sizes, Upsert(spark.range(-step, 5), ["id"]))
        )
    assert [latest.folders(name)[0] == first.path(name) for name in sizes] == [
        False,
        True,
    ]
    assert_same_rows(latest.read("small"), spark.range(-2, 10))


def test_attached_files_are_never_modified(spark, tmp_path, location):
    table(spark, "id bigint", [(1,), (2,)]).write.parquet(str(tmp_path / "source"))
    original_files = {
        path: path.read_bytes() for path in (tmp_path / "source").iterdir()
    }
    snapshot = Snapshot.latest(spark, location).commit(
        {"t": Attach(str(tmp_path / "source"), COLUMNS)}
    )
    snapshot = snapshot.commit(
        {"t": Upsert(table(spark, COLUMNS, [(2, "set")]), ["id"])}
    ).compact()
    assert_same_rows(snapshot.read("t"), [(1, None), (2, "set")])
    assert {
        path: path.read_bytes() for path in (tmp_path / "source").iterdir()
    } == original_files


def test_random_writes_match_dict_reference_model(spark, location, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_SMALL_FOLDERS", 3)
    rng, snapshot, expected = random.Random(3), Snapshot.latest(spark, location), {}
    for step in range(16):
        if step % 3 == 0:
            rows = {100 + step: "appended"}
            write = Append(table(spark, COLUMNS, rows.items()))
        else:
            keys = [*range(4), *range(100, 100 + step, 3)]
            rows = {
                key: rng.choice([None, f"step {step}"]) for key in rng.sample(keys, 2)
            }
            deleted_keys = rng.sample(keys, 2)
            write = Upsert(
                table(spark, COLUMNS, rows.items()),
                ["id"],
                table(spark, "id bigint", zip(deleted_keys)),
            )
            expected = {
                key: text for key, text in expected.items() if key not in deleted_keys
            }
        expected |= rows
        snapshot = snapshot.commit({"t": write})
        assert_same_rows(snapshot.read("t"), expected.items())
    assert len(snapshot.folders("t")) <= 9

    (folder,) = snapshot.compact().folders("t")
    assert_same_rows(spark.read.parquet(folder), expected.items())


def test_appends_are_compacted_without_rewriting_base_folder(
    spark, location, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_SMALL_FOLDERS", 3)
    snapshot = Snapshot.latest(spark, location).commit({"t": Replace(spark.range(1))})
    folder_counts = []
    (base_folder,) = snapshot.folders("t")
    for row_id in range(1, 11):
        snapshot = snapshot.commit({"t": Append(spark.range(row_id, row_id + 1))})
        folder_counts.append(len(snapshot.folders("t")))
    assert (
        folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
        and snapshot.folders("t")[0] == base_folder
    )
    assert_same_rows(snapshot.read("t"), spark.range(11))


def test_corrupted_export_raises(spark, location):
    export = Export(
        lambda folder: write_files(local_path(folder), {"report.txt": "complete"})
    )
    snapshot = Snapshot.latest(spark, location).commit({"report": export})
    (local_path(snapshot.path("report")) / "report.txt").write_text("cut")
    with pytest.raises(OSError, match="damaged"):
        snapshot.path("report")


def make_session_without_checkpoints(master, checkpoint_dir=None):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_checkpoints(master))
    session = make_session_without_checkpoints(master, "hdfs:///shared")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_session_falls_back_to_temporary_checkpoint_dir():
    session = make_session_without_checkpoints("local[2]")
    shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_read_recent_skips_base_folder_unless_it_has_matching_rows(spark, location):
    snapshot = Snapshot.latest(spark, location).commit(
        {"t": Replace(table(spark, COLUMNS, [(1, "a"), (2, "b")]))}
    )
    assert snapshot.read_recent("t", COLUMNS, F.col("text") > "b").collect() == []
    writes = [
        Append(table(spark, COLUMNS, [(3, "c")])),
        Upsert(table(spark, COLUMNS, [(1, "d")]), ["id"]),
    ]
    snapshot = snapshot.commit({"t": writes})
    recent_df = snapshot.read_recent("t", COLUMNS, F.col("text") > "b")
    assert_same_rows(recent_df, [(3, "c"), (1, "d")])
    assert not any("/t/v1-" in path for path in recent_df.inputFiles())
    assert_same_rows(
        snapshot.read_recent("t", COLUMNS, F.col("text") < "d"), [(2, "b"), (3, "c")]
    )
