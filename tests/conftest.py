import os

import pytest

from ledgerprep.operators import ordered, skew
from ledgerprep.session import build_session, temporary_settings
from tests.support import tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session that retries a failed task once, to mimic a cluster."""
    # A time zone with daylight saving exposes logic that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data plans: split groups, and disable auto-broadcast and partition coalescing."""
    monkeypatch.setattr(ordered, "MAX_WHOLE_GROUP_ROWS", 5)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Return each test data directory in turn, forcing large-data plans for the edge-case data."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
