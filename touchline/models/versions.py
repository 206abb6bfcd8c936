"""Model versioning: each training run saves a new version in the model directory and retains earlier versions."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from touchline.folders import Folder
from touchline.schemas import MissingTable
from touchline.session import new_scratch_dir

_VERSION_PREFIX = "version="


def _get_latest_version_number(folder: Folder) -> int:
    return max(
        (
            int(name.removeprefix(_VERSION_PREFIX))
            for name in folder.names()
            if name.startswith(_VERSION_PREFIX)
        ),
        default=0,
    )


def save_model_version(
    spark: SparkSession, model_dir: str | None, save_fn: Callable[[str], None]
) -> str:
    """Call ``save_fn`` with a staging path, publish the completed output as the next version, and return its path."""
    folder = Folder(spark, model_dir or new_scratch_dir(spark, "model"))
    staging_path = folder.staging_path()
    save_fn(staging_path)
    version_name = f"{_VERSION_PREFIX}{_get_latest_version_number(folder) + 1}"
    folder.publish(staging_path, version_name)
    return folder / version_name


def get_latest_version_path(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest model version in ``model_dir``."""
    folder = Folder(spark, model_dir)
    if not (version := _get_latest_version_number(folder)):
        raise MissingTable(f"no model is stored in {folder.path}")
    return folder / f"{_VERSION_PREFIX}{version}"
