import os

import pytest

from reelmood import scratch
from reelmood.operators import joins
from reelmood.session import local_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        # Lets streaming queries reuse generated code compiled by other tests.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = local_session(min(8, os.cpu_count()), settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def only_salt_splits(configure, monkeypatch):
    """Force salting for keys with over 40 rows: disable AQE and broadcast only the hot key list."""
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        joins, "broadcast_if_small", lambda hot_keys_df: hot_keys_df.hint("broadcast")
    )
    monkeypatch.setattr(joins, "TASK_BYTES", 40 * joins.ROW_BYTES)
