"""Redelivery of refused payloads until the receiver has them all."""

import json
import os

from civicpulse.sinks.outbox import ATTEMPT_HEADER, Outbox

SCHEMA = "batch_id long, event_id string, body string"


def _receiver(folder, least, down="down"):
    """Accepts a payload from its post number ``least`` on, unless a file says that it is down; keeps a log of what it accepts."""
    def post(url, body, headers, timeout):
        if os.path.exists(f"{folder}/{down}"):
            raise ConnectionError("refused")
        if int(headers[ATTEMPT_HEADER]) < least:
            return 503
        event = json.loads(body)["event"]
        with open(f"{folder}/{event}", "a") as log:
            log.write(f"{body}\n")
        return 201
    return post


def _payloads(spark, rows):
    return spark.createDataFrame([(b, e, json.dumps({"event": e, "batch": b, "n": n})) for b, e, n in rows], SCHEMA)


def test_every_payload_arrives_once_and_in_order(spark, workdir):
    outbox = Outbox(spark, f"{workdir}/outbox", "http://api/", _receiver(workdir, least=5), posts=2)
    outbox.add(_payloads(spark, [(b, e, 0) for b in (3, 1, 2) for e in "abc"] + [(1, "a", 0)]), "0")
    assert outbox.deliver() == 10
    outbox.add(_payloads(spark, [(4, "a", 0)]), "1")
    outbox.deliver_all(pause=0)
    found = [(r["batch_id"], r["event_id"], r["attempts"], r["status_code"]) for r in outbox.delivered().collect()]
    assert sorted(found) == sorted([(b, e, 5, 201) for b in (1, 2, 3) for e in "abc"] + [(1, "a", 5, 201), (4, "a", 5, 201)])
    assert [json.loads(x)["batch"] for x in open(f"{workdir}/a")] == [1, 1, 2, 3, 4]
    assert outbox.waiting().count() == 0


def test_a_receiver_that_is_down_loses_nothing_across_a_restart(spark, workdir):
    open(f"{workdir}/down", "w").close()
    first = Outbox(spark, f"{workdir}/outbox", "http://api/", _receiver(workdir, least=1), posts=2)
    first.add(_payloads(spark, [(1, "a", 0), (2, "a", 0)]), "0")
    assert first.deliver() == 2
    again = Outbox(spark, f"{workdir}/outbox", "http://api/", _receiver(workdir, least=1, down="up"), posts=2)
    again.add(_payloads(spark, [(1, "a", 0), (2, "a", 0)]), "0")  # a rerun micro-batch adds its payloads again
    again.deliver_all(pause=0)
    assert [(r["batch_id"], r["attempts"]) for r in again.delivered().orderBy("batch_id").collect()] == [(1, 3), (2, 1)]
