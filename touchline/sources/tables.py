"""Readers for stored input tables.

``data_dir`` is either a directory with one ``<name>.parquet`` file or directory per table, or
``catalog:<database>`` to read the tables by name from a database in the session catalog.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.folders import Folder
from touchline.schemas import TABLES, MissingTable, require_columns
from touchline.session import run_concurrently

_CATALOG_PREFIX = "catalog:"


def _resolve_catalog_name(data_dir: str, name: str) -> str | None:
    return (
        f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"
        if str(data_dir).startswith(_CATALOG_PREFIX)
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it against its declared schema. Undeclared columns are dropped.

    Raises ``MissingTable``, or ``SchemaMismatch`` for a missing or mistyped column, which would read as all null.
    """
    df = read_stored_table(spark, data_dir, name)
    require_columns(df.schema, TABLES[name], f"{name} in {data_dir}")
    return df.select(*TABLES[name].names)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, without validation. Raises ``MissingTable`` if it does not exist."""
    table = _resolve_catalog_name(data_dir, name)
    if not (
        spark.catalog.tableExists(table)
        if table
        else Folder(spark, data_dir).has(f"{name}.parquet")
    ):
        raise MissingTable(f"the table {name} does not exist in {data_dir}")
    return (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def read_stored_schema(spark: SparkSession, data_dir: str, name: str) -> StructType:
    """Return the table's stored schema, which may differ from its declared schema."""
    return read_stored_table(spark, data_dir, name).schema
