from __future__ import annotations

import uuid

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.support import sample_folder, write_export
from tillhouse.runtime.session import local_session


@pytest.fixture(scope="session")
def spark():
    # A time zone with DST exposes timezone-naive timestamps that are treated as instants.
    return local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Some tests read stage metrics, which Spark would otherwise evict.
            "spark.ui.retainedStages": "1000000",
        },
    )


@pytest.fixture(scope="session")
def samples() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_samples() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def export(tmp_path):
    """Return a function that writes the given tables to a new export directory."""
    export_dirs = (tmp_path / f"export{i}" for i in range(100))
    return lambda **tables: write_export(next(export_dirs), **tables)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
