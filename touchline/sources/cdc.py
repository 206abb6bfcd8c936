"""Change data capture (CDC): read a table's initial snapshot and subsequent JSON change envelopes.

An envelope contains ``before`` and ``after`` images, an ``op`` (c insert, u update, r snapshot read, d delete)
and a ``source`` that identifies the table. All transformations are stateless, so they work in batch and streaming.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from touchline.operators.json_objects import has_member_object, with_json_object
from touchline.schemas import RULE, TABLES, TEXT, record

SNAPSHOT_SEQ = -1


@dataclass(frozen=True)
class CapturedTable:
    """A source database table tracked through CDC.

    The first column of the ``row`` schema is the primary key; ``required`` lists additional non-nullable columns.
    """

    schema_name: str
    table_name: str
    row: StructType
    required: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.row.names[0]

    def snapshot(self, df: DataFrame) -> DataFrame:
        """Convert snapshot rows to changes ordered before all others. Decimals are cast to double, as in envelopes."""
        columns = (col(field.name).cast(field.dataType) for field in self.row)
        return df.select(
            lit(SNAPSHOT_SEQ).cast("long").alias("seq"), lit("r").alias("op"), *columns
        )

    def read(self, db_changes: DataFrame) -> DataFrame:
        """Parse envelopes, adding ``op``, ``before``, ``after`` and a rejection ``reason`` for invalid ones.

        Changes to other tables are filtered out, which prevents a feedback loop from a sink's own writes.
        """
        envelope_schema = record(
            before=self.row,
            after=self.row,
            op=TEXT,
            source=record(schema=TEXT, table=TEXT),
        )
        is_this_table = (col("source.schema") == self.schema_name) & (
            col("source.table") == self.table_name
        )
        is_complete = " AND ".join(
            f"after.{name} IS NOT NULL" for name in (self.key, *self.required)
        )
        reason = f"""CASE WHEN envelope IS NULL THEN 'null_envelope'
                          WHEN _object IS NULL THEN 'not_object'
                          WHEN source IS NULL THEN 'no_source'
                          WHEN op IS NULL OR op NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
                          WHEN IF(op = 'd', before.{self.key} IS NULL, NOT ({is_complete})) THEN 'bad_image' END"""
        # Skip parsing envelopes that have a source but cannot contain this table's name, even in escaped form.
        may_match_table = col("envelope").contains(self.table_name) | col(
            "envelope"
        ).contains("\\")
        candidates = db_changes.filter(
            may_match_table | ~has_member_object("envelope", "source")
        )
        return (
            with_json_object(candidates, "envelope", "_object", envelope_schema)
            .select("*", "_object.*")
            .filter(is_this_table | isnull("source"))
            .withColumn("reason", expr(reason))
            .drop("_object", "source")
        )

    def changelog(self, envelopes: DataFrame) -> DataFrame:
        """Flatten the valid envelopes from ``read`` to their after image, or to only the key for deletes."""
        key_expr = f"IF(op = 'd', before.{self.key}, after.{self.key}) AS {self.key}"
        value_exprs = (
            f"IF(op = 'd', NULL, after.{name}) AS {name}" for name in self.row.names[1:]
        )
        return envelopes.filter("reason IS NULL").selectExpr(
            "seq", "op", key_expr, *value_exprs
        )


RULES_TABLE = CapturedTable(
    "public", "offer_rules", RULE, required=("min_stake", "reward", "active")
)
OFFERS_TABLE = CapturedTable("public", "player_offers", TABLES["player_offers"])


def get_invalid_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return the envelopes from ``CapturedTable.read`` to quarantine, with their rejection reason."""
    return envelopes.filter("reason IS NOT NULL").select("seq", "envelope", "reason")
