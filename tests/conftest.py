"""Shared pytest fixtures for the Spark session and sample tables."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import Results, sample_dir, start_session
from ticketloom.sources.workspace import Workspace


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return start_session()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample(spark) -> Results:
    """Return job results for the mid-sized sample tables, each computed at most once."""
    return Results(spark, sample_dir("sf0.01"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def early_compaction(monkeypatch) -> None:
    """Lower the compaction threshold so that the third upsert triggers compaction."""
    monkeypatch.setattr("ticketloom.sources.tables._MAX_OPEN_UPSERTS", 2)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
