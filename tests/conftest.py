"""Shared fixtures for the local Spark session and test tables."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lexitally.session import BROADCAST_LIMIT, DOCUMENT_LIMIT, override_settings
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the size thresholds so small inputs exercise the large-input code paths."""
    limits = {BROADCAST_LIMIT: "64", DOCUMENT_LIMIT: "4096"}
    with override_settings(
        spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
