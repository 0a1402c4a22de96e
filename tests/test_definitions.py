"""Tests that every job with a SQL definition returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from inspect import signature
from itertools import chain

import pytest

from tests.compare import assert_tables_equal, run_sql
from tests.helpers import settings
from tillworks.definitions import load_sql_definition
from tillworks.jobs import JOBS

JOBS_BY_NAME = {job.__name__: job for job in chain(*JOBS.values())}
SQL_JOB_NAMES = sorted(
    sql_file.stem for sql_file in files("tillworks").glob("*/sql/*.sql")
)

# Each dataset runs with Spark config overrides that must not affect the results.
SPARK_CONF_BY_DATASET = {
    "small_dir": {"spark.sql.ansi.enabled": "false"},
    "odd_dir": {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_dir": {},
}


def requires_only_source_dir(name):
    parameters = signature(JOBS_BY_NAME[name]).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "source_dir",
    ]


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def runs(request, spark):
    """Run the selected jobs on a dataset and return its directory and the futures by job name.

    The jobs run concurrently because they spend most of their time waiting.
    """
    source_dir = request.getfixturevalue(request.param)
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = sorted({test.callspec.params["name"] for test in tests})

    def run_job(name):
        return JOBS_BY_NAME[name](spark, source_dir).toArrow()

    with settings(spark, SPARK_CONF_BY_DATASET[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        return source_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_sql_definition(runs, name):
    source_dir, futures = runs
    package = JOBS_BY_NAME[name].__module__.rpartition(".")[0]
    assert_tables_equal(
        futures[name].result(), run_sql(source_dir, load_sql_definition(package, name))
    )
