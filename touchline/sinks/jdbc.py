"""JDBC offers sink for databases that support ``INSERT ... ON CONFLICT``, such as PostgreSQL."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from touchline.operators.key_ranges import compute_key_ranges, running_sum
from touchline.operators.records import earliest_by_key
from touchline.schemas import OFFER, OFFER_FIELDS, require_columns
from touchline.session import materialize
from touchline.sources.jdbc import Database, RejectedWrite


def build_upsert_statement(
    table: str, staging_table: str, first_row: int, last_row: int
) -> str:
    """Build SQL to upsert a range of staged offers by player. Other columns are preserved, or defaulted on insert."""
    columns = ", ".join(OFFER_FIELDS)
    updates = ", ".join(f"{name} = excluded.{name}" for name in OFFER_FIELDS[1:])
    return (
        f"INSERT INTO {table} ({columns}) SELECT DISTINCT ON (player_id) {columns} FROM {staging_table} "
        f"WHERE place BETWEEN {first_row} AND {last_row} ORDER BY player_id, place DESC "
        f"ON CONFLICT (player_id) DO UPDATE SET {updates}"
    )


class JdbcOffersTable:
    """Upserts into an existing database table whose primary key is ``player_id``.

    Executors load each batch into its own staging table, which is merged in a single statement. If the database
    rejects the merge, the batch is bisected to isolate the failing offers, so each costs a few extra statements.
    ``updated_at`` uses the column default, the database's current timestamp.
    """

    def __init__(self, database: Database, table: str):
        self.database, self.table = database, table
        require_columns(self.read().schema, OFFER, f"offers table {table}")

    def read(self) -> DataFrame:
        """Read the offers table, which has one row per player."""
        return self.database.read(self.table, "player_id")

    def upsert(
        self, offers: DataFrame, batch_id: int, order: Sequence[str], time: str
    ) -> DataFrame:
        """Upsert each player's latest offer by ``order`` that the database accepts, and return the rejected offers.

        An offer superseded by a later one in the same batch may never be attempted. Retries are idempotent.
        """
        deduplicated = earliest_by_key(offers, order, order)
        numbered_offers = materialize(
            compute_key_ranges(offers, [], order).scan(
                deduplicated, place=running_sum(lit(1))
            )
        )
        staging_rows = numbered_offers.withColumn("error", lit(None).cast("string"))
        staging_table = f"touchline_{batch_id}_{uuid.uuid4().hex}"
        try:
            self.database.create(
                staging_table, staging_rows.select("place", *OFFER_FIELDS, "error")
            )
            self.database.execute(
                f"CREATE INDEX {staging_table}_place ON {staging_table} (place)"
            )
            if self._merge(staging_table, 1, numbered_offers.count()):
                return staging_rows.limit(0)
            errors = (
                self.database.read(staging_table, "player_id")
                .filter("error IS NOT NULL")
                .select("place", "error")
            )
            return numbered_offers.join(materialize(errors), "place")
        finally:
            self.database.execute(f"DROP TABLE IF EXISTS {staging_table}")

    def _merge(self, staging_table: str, first_row: int, last_row: int) -> bool:
        """Merge a range of staged offers in order, bisecting on rejection and recording per-row errors.

        Return True if the whole range was merged on the first attempt.
        """
        try:
            self.database.execute(
                build_upsert_statement(self.table, staging_table, first_row, last_row)
            )
            return True
        except RejectedWrite as exc:
            error = str(exc)
        if first_row >= last_row:
            self.database.execute(
                f"UPDATE {staging_table} SET error = ? WHERE place = {first_row}", error
            )
        else:
            midpoint = (first_row + last_row) // 2
            self._merge(staging_table, first_row, midpoint)
            self._merge(staging_table, midpoint + 1, last_row)
        return False
