"""Decode a streaming Avro log whose records may arrive before their writer schemas are registered."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from touchline.operators.lookups import join_lookup
from touchline.operators.records import once, union_by_name
from touchline.schemas import FLAG, LONG, TABLES, TEXT, merge_schemas, record
from touchline.session import cached, run_concurrently
from touchline.sinks.keyed_table import MergeOnReadTable
from touchline.sinks.tables import AppendLog, SnapshotTable
from touchline.sources.avro_log import FIELDS, FRAME_SCHEMA_ID, decode_avro
from touchline.sources.tables import read_tables
from touchline.streaming.job import JobSettings, StreamJob, running
from touchline.streaming.replay import Replay, seq_range

_RAW_SCHEMA = TABLES["avro_records"]
_OUTCOME_SCHEMA = record(schema_id=LONG, outcome=TEXT, was_parked=FLAG)


class AvroDecoderJob(StreamJob):
    """Appends each valid record to the typed log ``decoded`` exactly once, preserving its ``seq``.

    ``writer_schemas`` reads the registered schemas and is called for every batch. Records that fail to decode are
    stored in ``quarantine`` with their raw value and ``outcome``. Those with an unknown schema are marked
    ``was_parked`` and retried in the first batch after their schema is registered.
    """

    logs = ("avro_records",)

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        writer_schemas: Callable[[], DataFrame],
    ):
        super().__init__(spark, settings)
        self.writer_schemas = writer_schemas
        self.schemas_seen = SnapshotTable(
            spark, self.state / "schemas", "schema_id long, schema_json string"
        )
        self.decoded = AppendLog(
            spark,
            self.output / "decoded",
            merge_schemas(record(seq=LONG, topic=TEXT), _OUTCOME_SCHEMA, FIELDS),
        )
        self.quarantine = MergeOnReadTable(
            spark,
            self.output / "quarantine",
            ["schema_id", "seq"],
            merge_schemas(_RAW_SCHEMA, _OUTCOME_SCHEMA),
            bucket_by=["schema_id"],
        )

    def transform(self, avro_records: DataFrame) -> DataFrame:
        return avro_records

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Snapshot the registry so that a retried batch uses the same schemas, even if more were registered since.
        self.schemas_seen.write(self.writer_schemas(), batch_id)
        schemas = self.schemas_seen.read(before=batch_id + 1)
        records = once(batch).withColumn("is_retry", lit(False))
        new_schema_ids = schemas.subtract(
            self.schemas_seen.read(before=batch_id)
        ).select("schema_id")
        if not new_schema_ids.isEmpty():
            pending = self.quarantine.read(batch_id, near=new_schema_ids).filter(
                "outcome = 'unknown_schema'"
            )
            retryable = join_lookup(
                pending, new_schema_ids, "schema_id", spread_by="seq", how="left_semi"
            )
            records = records.union(retryable.select(*_RAW_SCHEMA.names, lit(True)))

        status_columns = {
            "schema_id": expr(FRAME_SCHEMA_ID),
            "was_parked": expr("is_retry OR outcome = 'unknown_schema'"),
        }
        with cached(
            decode_avro(records, schemas).withColumns(status_columns)
        ) as results:
            results.count()
            quarantine_changes = results.withColumn(
                "deleted", expr("outcome = 'ok'")
            ).filter("is_retry OR NOT deleted")
            run_concurrently(
                self.spark,
                lambda: self.decoded.write(results.filter("outcome = 'ok'"), batch_id),
                lambda: self.quarantine.merge(quarantine_changes, batch_id),
            )

    def finish(self) -> None:
        """Retry unknown-schema records one final time if schemas were registered after the last batch."""
        known_schemas = self.schemas_seen.read()
        if (
            not self.writer_schemas()
            .select(*known_schemas.columns)
            .subtract(known_schemas)
            .isEmpty()
            or self.is_finished
        ):
            self.write_batch(
                self.quarantine.read().select(*_RAW_SCHEMA.names).limit(0),
                self._final_batch_id(),
            )

    def result(self) -> DataFrame:
        """Return the outcome of each record that ever had an unknown schema, with its schema ID as a signed integer."""
        signed_id = (
            "IF(schema_id < 2147483648, schema_id, schema_id - 4294967296) AS schema_id"
        )
        deferred = union_by_name(self.decoded.read(), self.quarantine.read()).filter(
            "was_parked"
        )
        return deferred.selectExpr("seq", "topic", signed_id, "outcome", *FIELDS.names)


def stream_avro_schema_recovery(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the stored Avro log with delayed schema registration and return the outcomes of unknown-schema records.

    Only version 1 schemas are available up to the midpoint of the ``seq`` range. Later versions are registered while
    the job is running, after it has been restarted once.
    """
    records, writer_schemas = read_tables(
        spark, data_dir, "avro_records", "writer_schemas"
    )
    low, high = seq_range(records)
    midpoint = (low + high) // 2
    replay = Replay(spark, {"avro_records": records}, work_dir, cuts=[midpoint])
    registry = AppendLog(
        spark, f"{replay.work_dir}/writer_schemas", TABLES["writer_schemas"]
    )
    registry.write(writer_schemas.filter("version_no = 1"), 0)

    job = AvroDecoderJob(spark, replay.settings, registry.read)
    if not job.is_finished:
        with running(job) as query:
            replay.feed(query, through=midpoint - 1)
        with running(job) as query:
            replay.feed(query, through=midpoint)
            registry.write(writer_schemas.filter("version_no != 1"), 1)
            replay.feed(query)
    job.finish()
    return job.result()
