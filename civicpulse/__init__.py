"""civicpulse: Spark jobs that turn citizen incident reports into decisions.

Reports arrive as JSON records on a broker topic. The jobs parse them, group
them into 10-minute event-time cells per district, neighborhood and incident
type, label every cell with a decision rule, and deliver the decisions as CSV
files and HTTP payloads, in batch or as a Structured Streaming query. Audits,
an incident registry and zone-catalog checks run over the same reports.

Layout:

* ``functions``  column expressions (parsing, rules, formatting)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    readers for report records, zone catalogs and decision logs
* ``sinks``      CSV, HTTP, topic and partitioned-table writers
* ``streaming``  the Structured Streaming jobs
* ``plans``      named end-to-end jobs taking ``(spark, tables_dir)``
"""

__all__ = ["settings", "schemas"]
