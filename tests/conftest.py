import os

import pytest
from pyspark.sql import SparkSession

from logweir.session import get_local_session
from tests.odd_archive import write_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session with a large UTC offset to expose time zone-dependent results."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "3",
    }
    session = get_local_session(cores=4, memory="4g", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_archive() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample archive sf0.01"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_plans(monkeypatch) -> None:
    """Lower size thresholds so small inputs exercise the plans for skewed keys and large lookup tables."""
    monkeypatch.setattr("logweir.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("logweir.operators.joins.ROWS_PER_PIECE", 3)
    monkeypatch.setattr("logweir.operators.joins.PAIRING_ROWS_PER_PIECE", 3)
    monkeypatch.setattr("logweir.plans.stages.ROWS_PER_CLEANING_TASK", 50)
    monkeypatch.setattr("logweir.plans.stages._FEW_DAYS", 1)
    monkeypatch.setattr("logweir.streaming.layers.BATCHES_PER_FOLD", 2)
    monkeypatch.setattr("logweir.streaming.summaries.BATCHES_PER_FOLD", 2)
    monkeypatch.setattr("logweir.operators.graph.LINKS_PER_TASK", 3)
    monkeypatch.setattr("logweir.operators.similarity.CROWDED_BUCKET", 2)
    monkeypatch.setattr("logweir.analytics.hostnames.SHORT_HISTORY", 1)
    monkeypatch.setattr("logweir.analytics.products.CROWDED_PARTNERS", 1)
