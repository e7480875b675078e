"""Kafka sink."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class KafkaTopic:
    """Publishes each row's `value` to a topic, with no message key and at-least-once delivery."""

    brokers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __call__(self, rows: DataFrame) -> None:
        writer_options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.options,
        }
        rows.select("value").write.format("kafka").options(**writer_options).save()
