"""HTTP delivery of decision payloads from the executors.

Each partition opens its own connection and posts one JSON body per row with JSON
``Content-Type`` and ``Accept`` headers. Any 2xx counts as delivered; other
codes and errors are recorded, never raised, so one bad request cannot fail a
batch. Outcomes are written once to a table, so the posts run exactly one
pass per call; a retried task may post its rows again, which receivers absorb
by upserting on ``event_id``.
"""

import http.client
import urllib.parse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

OUTCOME_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

JSON_HEADERS = {"Content-Type": "application/json", "Accept": "application/json"}


class ApiClient:
    """Posts over one connection, and opens a new one where the server has closed it.

    Called with the URL, the body, the headers and a timeout in seconds; returns the status code.
    Redirects are not followed.
    """

    def __init__(self):
        self._connection = self._server = None

    def __call__(self, url: str, body: str, headers: dict, timeout: float) -> int:
        parts = urllib.parse.urlsplit(url)
        if self._server != parts[:2]:
            self.close()
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        while True:
            reused = self._connection is not None
            if not reused:
                kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
                self._connection, self._server = kind(parts.netloc, timeout=timeout), parts[:2]
            try:
                self._connection.request("POST", target, body.encode("utf-8"), headers)
                response = self._connection.getresponse()
                response.read()
                return int(response.status)
            except Exception as error:
                self.close()
                if not (reused and isinstance(error, ConnectionError)):
                    raise

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
        self._connection = self._server = None


def _poster(url: str, timeout: float, transport):
    def post_partition(batches):
        send = transport or ApiClient()
        for pdf in batches:
            codes, oks, errors = [], [], []
            for body in pdf["body"]:
                try:
                    code = int(send(url, body, JSON_HEADERS, timeout))
                    codes.append(code)
                    oks.append(200 <= code < 300)
                    errors.append(None if 200 <= code < 300 else f"HTTP {code}")
                except Exception as exc:
                    codes.append(None)
                    oks.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({
                "event_id": pdf["event_id"],
                "status_code": pd.array(codes, dtype="Int32"),
                "ok": oks,
                "error": errors,
            })
    return post_partition


def post_requests(payloads: DataFrame, url: str, timeout: float = 10.0, transport=None,
                  max_parallel: int = None) -> DataFrame:
    """Lazy outcome rows of posting each ``(event_id, body)``.

    Every action on the result posts again; ``post_payloads`` runs it once.
    ``max_parallel`` caps the partitions, hence the concurrent clients.
    """
    df = payloads.select("event_id", "body")
    if max_parallel is not None:
        df = df.coalesce(max_parallel)
    return df.mapInPandas(_poster(url, timeout, transport), OUTCOME_SCHEMA)


def post_payloads(payloads: DataFrame, url: str, outcomes_dir: str, timeout: float = 10.0,
                  transport=None, max_parallel: int = None) -> DataFrame:
    """Posts every payload once, stores the outcomes, and returns them."""
    outcomes = post_requests(payloads, url, timeout, transport, max_parallel)
    outcomes.write.mode("overwrite").parquet(outcomes_dir)
    return payloads.sparkSession.read.parquet(outcomes_dir)
