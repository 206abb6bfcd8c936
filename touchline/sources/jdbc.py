"""JDBC access to SQL tables, with parallel partitioned reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_DIGEST_PREFIXES = 16**4
# SQLSTATE classes caused by invalid data: data exceptions, constraint and check option violations, and trigger errors.
_REJECTED_SQLSTATE_CLASSES = ("22", "23", "44", "P0")


class RejectedWrite(ValueError):
    """Raised when the database rejects a statement because it would write invalid values."""


def build_partition_predicates(key: str, num_partitions: int) -> list[str]:
    """Build SQL predicates that hash-partition a table into roughly equal parts on a non-null text key."""
    lower_bounds = [
        f"{index * _DIGEST_PREFIXES // num_partitions:04x}"
        for index in range(num_partitions)
    ]
    return [
        f"md5({key}) >= '{start}' AND md5({key}) < '{end}'"
        for start, end in pairwise([*lower_bounds, "g"])
    ]


@dataclass(frozen=True)
class Database:
    """A PostgreSQL-compatible database with a ``connections`` limit. Its JDBC driver must be on the classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str, key: str) -> DataFrame:
        """Read a table in parallel, with one hash partition of its primary key per task.

        Partitions are not read at the same point in time. The result is still a valid CDC snapshot as long as
        change capture starts before the read, since every change replaces the entire row.
        """
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        predicates = build_partition_predicates(key, self.connections)
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def create(self, table: str, df: DataFrame) -> None:
        """Write the DataFrame to a new table."""
        df.write.option("numPartitions", self.connections).jdbc(
            self.url, table, properties=dict(self.properties)
        )

    def execute(self, statement: str, *parameters: str) -> None:
        """Execute a statement that returns no rows. Raises ``RejectedWrite`` if the database rejects the data."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            prepared = connection.prepareStatement(statement)
            for index, value in enumerate(parameters, start=1):
                prepared.setString(index, value)
            prepared.executeUpdate()
        except Py4JJavaError as error:
            cause = error.java_exception
            is_sql_error = is_instance_of(
                self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
            )
            if is_sql_error and (cause.getSQLState() or "").startswith(
                _REJECTED_SQLSTATE_CLASSES
            ):
                raise RejectedWrite(cause.toString()) from error
            raise
        finally:
            connection.close()
