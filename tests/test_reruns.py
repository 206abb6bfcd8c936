"""Test that every job that writes output can be rerun into the same directory with unchanged or appended input."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_same_rows
from tests.support.rough_logs import generate_dirty_logs
from tests.support.story import ScenarioBuilder
from tests.support.tables import write_tables
from touchline.plans.offers import offers_backfill
from touchline.registry import discover_jobs
from touchline.schemas import TABLES, SchemaMismatch
from touchline.sinks.tables import OutputOwnershipConflict
from touchline.streaming.offers import stream_offers

JOBS = discover_jobs()
OUTPUT_PARAMETER_BY_JOB = {
    name: "output_dir"
    for name, job in JOBS.items()
    if "output_dir" in inspect.signature(job).parameters
}
OUTPUT_PARAMETER_BY_JOB |= dict.fromkeys(
    ["stream_offers", "stream_sink_refusals"], "work_dir"
)
# These tables retain history and are read through dedicated classes; ``test_batch_jobs`` covers their reruns.
VERSIONED_TABLES = {"player_offers/changes", "open_bets"}


def read_raw_tables(spark, base_dir):
    """Read each output table under ``base_dir`` as plain Parquet, as an external consumer would."""
    dir_parts = (
        path.relative_to(base_dir).parts[:-1] for path in base_dir.rglob("part-*")
    )
    tables = {
        "/".join(part for part in parts if "=" not in part) for parts in dir_parts
    }
    output_tables = (
        name
        for name in tables
        if "/_" not in f"/{name}" and not name.startswith(("inbox", "state"))
    )
    return {
        name: spark.read.parquet(f"{base_dir}/{name}").drop("batch_id").toArrow()
        for name in output_tables
    }


@pytest.fixture(scope="module")
def reruns(request, spark, rough_dir, tmp_path_factory):
    """Run the selected jobs concurrently, each once into a fresh directory and three times into a reused one."""
    base_dir = tmp_path_factory.mktemp("reruns")
    partial_logs = {
        name: [row for row in rows if row.get("seq", 0) < 2000]
        for name, rows in generate_dirty_logs(seed=1).items()
    }
    inputs_by_mode = {
        "fresh": [rough_dir],
        "reused": [
            write_tables(base_dir / "early", partial_logs),
            rough_dir,
            rough_dir,
        ],
    }

    def run_job(name, mode):
        session = spark.newSession()
        output_dir = base_dir / mode / name
        for data_dir in inputs_by_mode[mode]:
            result = JOBS[name](
                session, data_dir, **{OUTPUT_PARAMETER_BY_JOB[name]: str(output_dir)}
            )
        return read_raw_tables(session, output_dir) | {"result": result.toArrow()}

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "reruns" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        name: [pool.submit(run_job, name, mode) for mode in inputs_by_mode]
        for name in reversed(job_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OUTPUT_PARAMETER_BY_JOB)
def test_rerun_output_matches_single_full_run(reruns, name):
    fresh, reused = (future.result(timeout=900) for future in reruns[name])
    assert reused.keys() == fresh.keys() != {"result"}
    for table in fresh.keys() - VERSIONED_TABLES:
        assert_same_rows(reused[table], fresh[table])


def test_backfill_and_streaming_job_cannot_write_to_each_others_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ScenarioBuilder().rule().bet("a").event().tables
    )
    stream_offers(spark, data_dir, f"{tmp_path}/live")
    with pytest.raises(OutputOwnershipConflict):
        offers_backfill(spark, data_dir, f"{tmp_path}/live/output")
    offers_backfill(spark, data_dir, f"{tmp_path}/filled/output")
    with pytest.raises(StreamingQueryException, match="a batch job replaces"):
        stream_offers(spark, data_dir, f"{tmp_path}/filled")
    assert [
        spark.read.parquet(f"{tmp_path}/{name}/output/offers").count()
        for name in ("live", "filled")
    ] == [1, 1]


@pytest.fixture(scope="module")
def narrow_dir(tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("narrow"), {})
    for name, schema in TABLES.items():
        path = f"{data_dir}/{name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(schema.names[1]), path)
    return data_dir


@pytest.mark.parametrize("name", JOBS)
def test_job_rejects_input_with_missing_column(spark, narrow_dir, name):
    with pytest.raises(SchemaMismatch, match="is missing"):
        JOBS[name](spark, narrow_dir)
