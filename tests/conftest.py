import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest

from loadloom.jobs import JOBS
from loadloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes any job that confuses wall-clock time with instants.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start in a temp directory so that, as on a cluster, workers cannot import the package from their working directory.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def start_jobs(spark):
    """Submit jobs concurrently, since each is mostly idle on small tables. The callable returns a future per job name."""
    with ThreadPoolExecutor(4) as pool:

        def submit_jobs(job_names, data_dir):
            return {
                name: pool.submit(lambda job=JOBS[name]: job(spark, data_dir).toArrow())
                for name in job_names
            }

        yield submit_jobs
