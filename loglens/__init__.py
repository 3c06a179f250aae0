"""loglens: web access-log analytics as composable Spark DataFrame operators.

The package turns raw access-log lines (from files, a table or a Kafka topic)
into typed requests, ranks the most requested products, and raises
severity-graded alerts when HTTP errors spike, in batch and in Structured
Streaming.  Every operator is a plain function ``DataFrame -> DataFrame`` made
of Spark's built-in expressions, so Catalyst can prune, push down and
pipeline the whole job.

Layout:

* ``loglens.functions`` - column expressions (log patterns, parsing, UTC time).
* ``loglens.sources``   - readers and writers (tables, text files, topics, sinks).
* ``loglens.operators`` - DataFrame operators (parsing, products, alerts, ...).
* ``loglens.plans``     - named batch queries and jobs built from operators.
* ``loglens.streaming`` - Structured Streaming jobs.
"""

__version__ = "0.1.0"
