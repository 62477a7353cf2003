from __future__ import annotations

import pytest

from casewatch.session import build_session
from casewatch.sources.store import Store
from tests.dirty_tables import write_dirty_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch(configure, monkeypatch, tmp_path):
    """Provide an isolated checkpoint directory for one test.

    The real setting is immutable once the session starts, so a test-only config key is patched in.
    """
    monkeypatch.setattr(
        "casewatch.scratch.SHARED_FOLDER_SETTING", "test.checkpoint.dir"
    )
    configure("test.checkpoint.dir", str(tmp_path / "scratch"))
    return tmp_path / "scratch"


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_dirty_tables(tmp_path_factory.mktemp("empty"), empty=True)
