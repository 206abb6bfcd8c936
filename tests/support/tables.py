"""Helpers for building input tables from dictionaries and querying them."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.schemas import TABLES


def write_tables(data_dir, tables):
    """Write every input table as Parquet and return the directory. Tables not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples or dictionaries via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
