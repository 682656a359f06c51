"""The decision stream's changes, and a stored table of the decisions that still stand.

A decision is inserted when its cell first matches a rule, updated as more reports arrive, and
deleted when the cell becomes mixed. A receiver that applies the feed in order of ``batch_id``
holds exactly the decisions that stand.

The table of standing decisions is kept by UTC day of their window. Each step of the stream
writes the days that it touches into a folder of its own, and readers take every day from the
latest step that wrote it. So nothing is overwritten while it is read, and a repeated step only
replaces its own folder. Deleted decisions stay in the stored days, marked by ``op``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.time import utc_day
from civicpulse.schemas import CELL_KEYS, DECISION_COLUMNS, DECISION_SCHEMA
from civicpulse.sources.tables import path_exists

_COLUMNS = ["batch_id", "op", *DECISION_COLUMNS]
_SCHEMA = "batch_id long, op string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DECISION_SCHEMA.fields)


@dataclass
class ChangeFeed:
    """Changes and standing decisions under ``folder``."""
    spark: SparkSession
    folder: str

    def add(self, changes: DataFrame, version: str, last_batch: int) -> None:
        """Stores the changes of one step of the stream, whose last 30-second batch is ``last_batch``."""
        path = f"{self.folder}/changes/v={version}"
        changes.select(*_COLUMNS).write.mode("overwrite").parquet(path)
        changed = self.spark.read.schema(_SCHEMA).parquet(path).withColumn("day", utc_day(F.col("window_start")))
        earlier = self._latest_days(before=last_batch)
        if earlier is not None:
            touched = earlier.join(F.broadcast(changed.select("day").distinct()), "day", "left_semi")  # a row per day
            changed = changed.unionByName(touched)
        rest = [c for c in _COLUMNS if c not in CELL_KEYS]
        latest = changed.groupBy("day", *CELL_KEYS).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("last"))
        (latest.select("day", *CELL_KEYS, "last.*").write.mode("overwrite").partitionBy("day")
         .parquet(f"{self.folder}/standing/upto={last_batch}"))

    def _latest_days(self, before: int = None) -> DataFrame | None:
        """Every day as the latest step that touched it left it, of steps that end before a batch."""
        path = f"{self.folder}/standing"
        if not path_exists(self.spark, path):
            return None
        rows = self.spark.read.schema(f"{_SCHEMA}, upto long, day date").parquet(path)
        if before is not None:
            rows = rows.where(F.col("upto") < before)
        days = rows.groupBy("day").agg(F.max("upto").alias("upto"))
        return rows.join(F.broadcast(days), ["day", "upto"]).select("day", *_COLUMNS)  # a row per day

    def changes(self) -> DataFrame:
        """All changes so far: ``batch_id``, ``op`` and the cell's values after that batch."""
        return self.spark.read.schema(_SCHEMA).parquet(f"{self.folder}/changes/*")

    def standing(self) -> DataFrame:
        """The decisions that stand after all changes so far."""
        days = self._latest_days()
        days = self.spark.createDataFrame([], _SCHEMA) if days is None else days
        return days.where("op <> 'delete'").select(*DECISION_COLUMNS)
