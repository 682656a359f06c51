"""Streaming sources of report records.

Live deployments subscribe to the broker topic; replays and tests read a
folder of Parquet files in the broker's record layout. Both give the same
columns, so every downstream transform is shared.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicpulse.schemas import MESSAGE_SCHEMA


@dataclass
class ReportSource:
    """Where the report records come from.

    ``format="kafka"`` subscribes to ``topic`` from the earliest offset and
    keeps going past lost offsets; ``format="parquet"`` reads record files
    from ``path`` in modification-time order. ``max_per_trigger`` caps a
    micro-batch (offsets for Kafka, files for Parquet).
    """
    format: str = "kafka"
    topic: str = None
    bootstrap_servers: str = None
    path: str = None
    max_per_trigger: int = None
    path_glob: str = None
    options: dict = field(default_factory=dict)


def reader_options(source: ReportSource) -> dict:
    """The stream reader options a source maps to."""
    if source.format == "kafka":
        opts = {
            "kafka.bootstrap.servers": source.bootstrap_servers,
            "subscribe": source.topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if source.max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(source.max_per_trigger)
    else:
        opts = {}
        if source.max_per_trigger:
            opts["maxFilesPerTrigger"] = str(source.max_per_trigger)
        if source.path_glob:
            opts["pathGlobFilter"] = source.path_glob
    opts.update(source.options)
    return opts


def report_stream(spark: SparkSession, source: ReportSource, optional: str = None) -> DataFrame:
    """An unbounded DataFrame of raw records: key, value, topic, partition,
    offset, timestamp, timestampType.

    Record files may hold the ``optional`` columns too, given as a schema; where they don't,
    these are null.
    """
    reader = spark.readStream.format(source.format).options(**reader_options(source))
    if source.format == "kafka":
        return reader.load()
    extra = StructType.fromDDL(optional).fields if optional else []
    return reader.schema(StructType([*MESSAGE_SCHEMA.fields, *extra])).load(source.path)
