"""hitlog: HTTP access-log ingest and traffic reports on Apache Spark.

The library turns raw JSON log messages (from a Kafka topic or a file
stand-in) into a typed, date- and hour-partitioned log table, and computes
the traffic reports an operations dashboard shows: requests per minute and
method, per-minute latency, top URLs, error-code distribution and the most
recent requests, for a live minute or a historical range.

Everything is expressed with DataFrames and Structured Streaming so that
Catalyst plans the work; no row-at-a-time Python runs in the hot path.

Sub-packages:

* ``functions``  column expressions (payload parsing, time, numbers, wire form)
* ``sources``    readers and writers (topic, log table, lake, text extract)
* ``operators``  filters, aggregations, rankings and audits over log rows
* ``plans``      batch jobs that chain sources and operators into reports
* ``streaming``  continuous ingest, running aggregates and publishing
"""

from hitlog.session import configure, scratch_path

__all__ = ["configure", "scratch_path"]
