import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sluiceway.sources.commits import BatchId, CommitFolder
from sluiceway.sources.parquet import read_parquet
from sluiceway.sources.tables import Table
from sluiceway.workspace import Workspace, closing_workspaces, get_shared_folder
from tests.support import at, rows_of

DAY = 86_400


@pytest.mark.parametrize("name", ["t", "a.b; DROP TABLE c", "a.b.c.d"])
def test_rejects_malformed_table_names(spark, name):
    with pytest.raises(ValueError):
        Table(spark, name)


def test_concurrent_writers_cannot_claim_same_commit_number(spark, workspace):
    folder = CommitFolder(spark, workspace.path("commits"))
    with pytest.raises(
        FileExistsError
    ), folder.commit(), folder.commit() as winning_commit:
        winning_commit.note["writer"] = "faster"
    assert [commit.note for commit in folder.commits()] == [{"writer": "faster"}]


def test_batches_are_tracked_per_stream_across_commits(spark, workspace):
    folder = CommitFolder(spark, workspace.path("commits"))
    for batch_id in (BatchId("one", 0), None):
        with folder.commit(batch_id):
            assert not folder.holds(batch_id)
    assert folder.holds(BatchId("one", 0))
    assert not folder.holds(BatchId("one", 1)) and not folder.holds(BatchId("two", 0))


@pytest.mark.parametrize("n_row_groups, dealt_out", [(1, True), (256, False)])
def test_costly_rows_are_repartitioned_only_if_cores_would_idle(
    spark, tmp_path, n_row_groups, dealt_out
):
    n_cores = spark.sparkContext.defaultParallelism
    path = f"{tmp_path}/some rows.parquet"
    values = [os.urandom(n_cores * 10_000) for _ in range(256)]
    pq.write_table(
        pa.table({"value": values}), path, row_group_size=len(values) // n_row_groups
    )
    df = read_parquet(spark, path, "value binary", costly=True)
    plan_unchanged = df.sameSemantics(read_parquet(spark, path, "value binary"))
    assert plan_unchanged != (dealt_out and n_cores > 1)


def test_workspace_root_is_under_checkpoint_dir(spark, workspace):
    assert workspace.root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_closing_workspaces_removes_database_and_directory(spark):
    initial_db_count = spark.sql("SHOW DATABASES").count()
    with closing_workspaces():
        workspace = Workspace(spark)
        workspace.table("t").append(spark.range(1))
        assert spark.sql("SHOW DATABASES").count() == initial_db_count + 1
    assert spark.sql("SHOW DATABASES").count() == initial_db_count
    assert not Path(workspace.root).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
