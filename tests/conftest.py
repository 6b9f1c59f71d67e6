import os
from pathlib import Path

import pytest

from tallyhouse import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.plans import shrink_partitions
from tests.support.world import World, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tallyhouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(spark, tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("awkward")
    write_tables(
        source_dir, generate_edge_case_tables(seed=1) | {"transfer_arrivals": []}
    )
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_source(spark, tmp_path_factory) -> str:
    return World(spark, tmp_path_factory.mktemp("empty")).source


@pytest.fixture
def world(spark, tmp_path) -> World:
    return World(spark, tmp_path)


@pytest.fixture
def tiny_partitions(monkeypatch):
    shrink_partitions(monkeypatch)
