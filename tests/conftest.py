import os

import pytest

from tests.support.builders import write_rows
from tests.support.odd_tables import write_edge_case_tables
from tests.support.session import create_local_session
from wellspark.schemas import COMPLETIONS, PRODUCTION, PRODUCTION_REISSUES


def sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(str(tmp_path_factory.mktemp("spark")))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir):
    """Return a directory of the smallest sample tables, with rows appended for every edge case the sources allow."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir, base_dir=small_dir)
    return str(data_dir)


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that runs a predefined job on tables containing only the given rows."""

    def run(job, production=(), completions=(), reissues=()):
        write_rows(tmp_path / "production.parquet", production, PRODUCTION)
        write_rows(tmp_path / "completions.parquet", completions, COMPLETIONS)
        write_rows(
            tmp_path / "production_reissues.parquet", reissues, PRODUCTION_REISSUES
        )
        return job(spark, str(tmp_path))

    return run


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with auto-broadcast disabled, so joins are planned as they would be for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
