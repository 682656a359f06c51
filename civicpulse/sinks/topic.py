"""Publishing keyed records to a broker topic or to a replay folder.

With a Kafka connector on the classpath, records go to the topic; otherwise
(and for replay and tests) they are appended as Parquet in the broker's
``key``/``value`` layout.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class TopicTarget:
    """Where records go: ``format`` is ``kafka`` or ``parquet``."""
    format: str = "parquet"
    path: str = None
    topic: str = None
    options: dict = field(default_factory=dict)


def publish(records: DataFrame, target: TopicTarget) -> None:
    """Writes ``(key, value)`` records once per input row."""
    df = records.select("key", "value")
    if target.format == "kafka":
        writer = df.write.format("kafka").option("topic", target.topic)
        for k, v in target.options.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        df.write.mode("append").parquet(target.path)
