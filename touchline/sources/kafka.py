"""Read and write Kafka topics as DataFrames. Spark's Kafka connector must be on the classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RECORDS_PER_BATCH = 50_000_000


@dataclass(frozen=True)
class KafkaCluster:
    """A Kafka cluster, with optional client ``properties`` such as authentication settings."""

    servers: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        batch_size: int = RECORDS_PER_BATCH,
    ) -> DataFrame:
        """Stream the topics from the earliest offsets, limiting each micro-batch to ``batch_size`` records."""
        options = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": batch_size,
        }
        return (
            spark.readStream.format("kafka")
            .options(**self._client_options(), **options)
            .load()
        )

    def send(self, records: DataFrame, topic: str) -> None:
        """Write rows with ``key`` and ``value`` columns to a topic."""
        records.write.format("kafka").options(
            **self._client_options(), topic=topic
        ).save()

    def _client_options(self) -> dict[str, str]:
        properties = {**self.properties, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in properties.items()}
