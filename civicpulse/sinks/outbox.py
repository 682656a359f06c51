"""A stored list of payloads that the API has not accepted yet.

Payloads wait in a shared folder. A delivery round posts all that are waiting and writes, for
each, how often it was posted and the last answer; what was refused waits for the next round.
A round that is interrupted is repeated, and a restart goes on where the stored rounds end.
Posts never raise: an error counts as a refusal.

Payloads with the same event id go to one task and are posted in order of their batch. While
one is refused, later ones wait, so a receiver that overwrites by event id ends with the latest.
"""

import time
from dataclasses import dataclass
from typing import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.sinks.http import JSON_HEADERS, ApiClient
from civicpulse.sources.tables import path_exists

# Tells the receiver how often a payload has been posted, this time included.
ATTEMPT_HEADER = "X-Delivery-Attempt"
_QUEUED = "batch_id long, event_id string, body string, source string"
_ROUND = _QUEUED + ", attempts int, status_code int, accepted boolean"


@dataclass
class Outbox:
    """Payloads for ``url``, kept under ``folder``; a round posts each at most ``posts`` times."""
    spark: SparkSession
    folder: str
    url: str
    transport: Callable[[str, str, dict, float], int] = None
    posts: int = 3
    timeout: float = 10.0

    def add(self, payloads: DataFrame, source: str) -> None:
        """Puts ``batch_id, event_id, body`` rows on the list; adding the same ``source`` again replaces them."""
        queued = payloads.select(F.col("batch_id").cast("long").alias("batch_id"), "event_id", "body", F.lit(source).alias("source"))
        queued.write.mode("overwrite").parquet(f"{self.folder}/queued/{source}")

    def _rounds(self) -> int:
        done = 0
        while path_exists(self.spark, f"{self.folder}/rounds/{done}/_SUCCESS"):
            done += 1
        return done

    def _outcomes(self) -> DataFrame:
        done = [f"{self.folder}/rounds/{i}" for i in range(self._rounds())]
        return self.spark.read.schema(_ROUND).parquet(*done) if done else self.spark.createDataFrame([], _ROUND)

    def waiting(self) -> DataFrame:
        """Payloads not accepted so far, with the posts made."""
        done = self._rounds()
        refused = (self.spark.read.schema(_ROUND).parquet(f"{self.folder}/rounds/{done - 1}").where("not accepted")
                   if done else self.spark.createDataFrame([], _ROUND))
        if not path_exists(self.spark, f"{self.folder}/queued"):
            return refused
        queued = self.spark.read.schema(_QUEUED).parquet(f"{self.folder}/queued/*")
        new = queued.join(self._outcomes().select("source").distinct(), "source", "left_anti")
        return refused.unionByName(new.withColumn("attempts", F.lit(0)), allowMissingColumns=True)

    def deliver(self) -> int:
        """Posts what is waiting; returns how many payloads are still refused."""
        url, transport, posts, timeout = self.url, self.transport, self.posts, self.timeout

        def post(batches):
            send = transport or ApiClient()
            blocked = None  # the event id whose last payload was refused
            for rows in batches:
                found = []
                for event, body, attempts, status in zip(rows["event_id"], rows["body"], rows["attempts"], rows["status_code"]):
                    status, accepted, tries = None if pd.isna(status) else int(status), False, posts if event != blocked else 0
                    while tries and not accepted:
                        attempts, tries = attempts + 1, tries - 1
                        try:
                            status = int(send(url, body, JSON_HEADERS | {ATTEMPT_HEADER: str(attempts)}, timeout))
                        except Exception:
                            status = None
                        accepted = status is not None and 200 <= status < 300
                    blocked = None if accepted else event
                    found.append((attempts, status, accepted))
                attempts, status, accepted = zip(*found) if found else ((), (), ())
                yield rows.assign(attempts=list(attempts), status_code=pd.array(status, "Int32"), accepted=list(accepted))

        ordered = self.waiting().select(*[c.split()[0] for c in _ROUND.split(", ")]).repartition("event_id").sortWithinPartitions("event_id", "batch_id", "body")
        target = f"{self.folder}/rounds/{self._rounds()}"
        ordered.mapInPandas(post, _ROUND).write.mode("overwrite").parquet(target)
        return self.spark.read.schema(_ROUND).parquet(target).where("not accepted").count()

    def deliver_all(self, pause: float = 30.0) -> None:
        """Repeats rounds, ``pause`` seconds apart, until every payload is accepted."""
        while self.deliver():
            time.sleep(pause)

    def delivered(self) -> DataFrame:
        """``batch_id, event_id, body, attempts, status_code`` of the accepted payloads."""
        return self._outcomes().where("accepted").select("batch_id", "event_id", "body", "attempts", "status_code")
