from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from tallyhouse.scratch import materialize, get_scratch_root, workspace
from tallyhouse.sources.warehouse import ConcurrentWriteError
from tallyhouse.sources.writes import Append, Replace
from tests.support.rows import department
from tests.support.world import by_key


def test_readers_have_snapshot_isolation(spark, world):
    world.open().publish({"numbers": Replace(spark.range(3))})
    reader = world.open()
    world.open().publish({"numbers": Replace(spark.range(5))})
    assert (reader.read("numbers").count(), world.read("numbers").count()) == (3, 5)


def test_file_arriving_mid_job_is_not_visible_until_next_job(world):
    warehouse = world.add(departments=[department(1, "IT")]).open()
    assert warehouse.read("departments").count() == 1
    world.add(departments=[department(2, "HR")])
    assert (
        warehouse.read("departments").count(),
        world.read("departments").count(),
    ) == (1, 2)


def test_files_arriving_after_rewrite_are_ingested_exactly_once(world):
    for dept_id in (1, 2, 3):
        warehouse = world.add(departments=[department(dept_id, "new")]).open()
        assert by_key(warehouse.read("departments"), "dept_id", "dept_name") == {
            **dict.fromkeys(range(1, dept_id), "old"),
            dept_id: "new",
        }
        renamed_df = warehouse.read("departments").withColumn("dept_name", lit("old"))
        warehouse.publish({"departments": Replace(renamed_df)})


def test_failed_write_commits_no_tables(spark, world):
    warehouse = world.open()
    warehouse.publish({"numbers": Replace(spark.range(3))})
    failing_df = spark.range(1).select(raise_error("disk full").cast("int").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        warehouse.publish(
            {"numbers": Append(spark.range(9)), "other": Replace(failing_df)},
            run="load",
        )

    reopened = world.open()
    assert (reopened.stored_tables, reopened.read("numbers").count()) == (
        ["numbers"],
        3,
    )
    assert not reopened.finished("load")


def test_second_concurrent_writer_is_rejected(spark, world):
    first_writer = world.open()
    second_writer = world.open()
    first_writer.publish({"numbers": Replace(spark.range(1))})
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish({"numbers": Replace(spark.range(2))})
    assert world.read("numbers").count() == 1


def test_append_does_not_copy_or_modify_source_files(world):
    warehouse = world.add(departments=[department(1, "IT")]).open()
    source_files = sorted(Path(world.source).rglob("*"))
    warehouse.publish(
        {
            "departments": Append(
                warehouse.read("departments").withColumn("dept_id", lit(2))
            )
        }
    )

    assert by_key(world.read("departments"), "dept_id", "dept_name") == {
        1: "IT",
        2: "IT",
    }
    assert sorted(Path(world.source).rglob("*")) == source_files
    assert world.spark.read.parquet(f"{world.store}/departments/*").count() == 1


def test_warehouse_opens_at_latest_version(world):
    warehouse = world.open()
    for step in range(12):
        warehouse.publish({}, run="count", step=step)
        assert world.open().version == step + 1


def test_draft_is_isolated_resumable_and_committed_atomically(spark, world):
    world.open().draft("day").publish({"numbers": Replace(spark.range(2))}, run="day")
    warehouse = world.open()
    assert not warehouse.stores("numbers")

    draft = warehouse.draft("day")
    assert draft.finished("day")
    warehouse.adopt(draft)
    assert world.read("numbers").count() == 2


def test_workspace_cleans_up_only_its_own_materialized_files(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    external_file = get_first_file(materialize(spark.range(1)))
    with workspace(spark):
        workspace_file = get_first_file(materialize(spark.range(1)))
        assert workspace_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert external_file.exists() and not workspace_file.exists()


def test_cluster_requires_checkpoint_directory():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))
