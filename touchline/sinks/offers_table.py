"""The table that holds each player's latest offer."""

import json
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import StructType

from touchline.folders import Folder
from touchline.operators.offers import get_latest_per_player
from touchline.schemas import OFFER, OFFER_FIELDS, MissingTable, require_columns
from touchline.sinks.keyed_table import MergeOnReadTable, CopyOnWriteTable

_DEFINITION_FILE = "_table.json"


class OffersSink(Protocol):
    """An existing file-based or database table with one row per player."""

    def read(self) -> DataFrame:
        """Return one row per player."""

    def upsert(
        self, offers: DataFrame, batch_id: int, order: Sequence[str], time: str
    ) -> DataFrame:
        """Write each player's last offer by ``order``; doing so again for a batch changes nothing.

        Returns the offers that the table refused, with its ``error``. They stop no other offer.
        """


def _open_storage(
    folder: Folder, schema: StructType, plain: bool
) -> MergeOnReadTable | CopyOnWriteTable:
    insert_only_cols = [name for name in schema.names if name not in OFFER_FIELDS]
    return (CopyOnWriteTable if plain else MergeOnReadTable)(
        folder.spark, folder.path, ["player_id"], schema, first_wins=insert_only_cols
    )


class OffersTable:
    """Upserts into an existing offers table without creating it or altering its schema.

    Raises ``MissingTable`` if the table does not exist, or ``SchemaMismatch`` if it lacks an offer field.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        if not folder.has(_DEFINITION_FILE):
            raise MissingTable(f"no table is stored at {folder.path}")
        definition = json.loads(folder.read_text(_DEFINITION_FILE))
        self.table = _open_storage(
            folder, StructType.fromJson(definition["schema"]), definition["plain"]
        )
        self.constraints = definition["constraints"]
        require_columns(self.table.schema, OFFER, f"offers table {path}")

    def read(self) -> DataFrame:
        """Return one row per player."""
        return self.table.read()

    def claim(self, writer: str) -> None:
        """Set the writer ID for subsequent upserts."""
        self.table.claim(writer)

    def last_batch_id(self) -> int:
        """Return the batch ID of the latest upsert, or -1 if there is none."""
        return self.table.last_batch_id()

    def upsert(
        self, offers: DataFrame, batch_id: int, order: Sequence[str], time: str
    ) -> DataFrame:
        """Upsert each player's latest valid offer by ``order`` and return all offers that violate a constraint.

        Only the offer fields of an existing row are updated, so ``updated_at`` is a first-seen timestamp: a new
        player gets the ``time`` of their first offer, and an existing player keeps their value, even if it is null.
        """
        errors = (
            when(~expr(check), f"violates constraint {name}")
            for name, check in self.constraints.items()
        )
        checked = offers.withColumn(
            "error", coalesce(*errors, lit(None).cast("string"))
        )
        latest = get_latest_per_player(
            checked.filter("error IS NULL"), order, time
        ).select(*OFFER_FIELDS, "updated_at")
        null_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in self.table.schema
            if f.name not in latest.columns
        }
        self.table.merge(latest.withColumns(null_cols), batch_id)
        return checked.filter("error IS NOT NULL")


def copy_as_offers_table(
    df: DataFrame,
    path: str,
    *,
    plain: bool = False,
    constraints: Mapping[str, str] | None = None,
) -> OffersTable:
    """Create an offers table from the DataFrame's rows and schema if none exists, then open it.

    A ``plain`` table is copy-on-write: any Parquet reader can query it, but upserts cost more. ``constraints`` are
    named SQL conditions that act like CHECK constraints, rejecting any later offer for which one is false.
    """
    folder = Folder(df.sparkSession, path)
    if not folder.has(_DEFINITION_FILE):
        _open_storage(folder, df.schema, plain).load(df)
        definition = {
            "schema": df.schema.jsonValue(),
            "plain": plain,
            "constraints": dict(constraints or {}),
        }
        folder.write_text(_DEFINITION_FILE, json.dumps(definition))
    return OffersTable(df.sparkSession, path)
