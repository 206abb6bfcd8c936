"""Test that every job with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows
from tests.support.sessions import key_splitting_session
from tests.support.tables import run_sql, write_tables
from touchline.registry import discover_jobs
from touchline.statements import load_statement, list_statement_names

JOBS = discover_jobs()
JOBS["rejected_messages"] = lambda spark, data_dir: JOBS["stream_sink_dead_letters"](
    spark, data_dir
).drop("batch_id")


@pytest.fixture(scope="module")
def folders(sample_dir, rough_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "rough": rough_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs concurrently in separate sessions, since query planning dominates on small inputs."""

    def run_job(name, data):
        session = (
            key_splitting_session(spark) if data == "rough" else spark.newSession()
        )
        return JOBS[name](session, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {(case["name"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "rough", "empty"])
@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql(results, folders, name, data):
    expected = run_sql(folders[data], load_statement(name))
    actual = results[name, data].result(timeout=900)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows or data != "rough"
