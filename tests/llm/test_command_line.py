"""Tests for the CLI and for running tasks on executors that don't have this package installed."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.llm.support import random_text
from tests.support.tables import create_df
from touchline.llm.__main__ import JOBS, main


class DependencyOnlyUnpickler(pickle.Unpickler):
    """Unpickler that simulates an executor with only this package's dependencies installed."""

    def find_class(self, module, name):
        assert not module.startswith("touchline")
        return str if module.endswith("broadcast") else super().find_class(module, name)


def test_cli_runs_all_jobs_without_package_on_executors(spark, tmp_path, monkeypatch):
    def spy_dumps(serializer, command):
        commands.append(original_dumps(serializer, command))
        return commands[-1]

    rows = [(i, i, random_text(60, seed=i), "en", i % 2) for i in range(6)]
    for name in ("documents", "benchmark", "labels"):
        df = create_df(
            spark,
            rows,
            "doc_id long, item_id long, text string, lang string, quality int",
        )
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    commands = []
    original_dumps = CloudPickleSerializer.dumps
    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    for name in JOBS:
        main([name, "--data", str(tmp_path), "--save", f"{tmp_path}/{name}"])
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == len(rows)
    assert len(commands) >= len(JOBS)
    for command in commands:
        DependencyOnlyUnpickler(io.BytesIO(command)).load()


@pytest.mark.usefixtures("spark")
def test_missing_table_error_includes_table_name(tmp_path):
    with pytest.raises(SystemExit, match="documents does not exist"):
        main(["secrets", "--data", str(tmp_path)])
