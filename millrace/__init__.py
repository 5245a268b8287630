"""millrace: Spark DataFrame and Structured Streaming jobs for plant telemetry.

The package turns raw plant data -- broker logs of JSON sensor messages, landed CSV
telemetry files, shop-floor production intervals, process samples and a stored
collection of reading documents -- into decoded, cleaned, profiled and sequenced
tables.  Every operator is a lazy function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst can prune, push down and plan it, and the
same function serves batch and streaming input wherever Spark allows it.

Layout
------
``sources``    readers for message logs, landed files, documents and tables
``functions``  column expressions: payload decoding, line decoding, time math
``operators``  DataFrame transformations: cleaning, profiles, sequences, lookup
``sinks``      batch and micro-batch writers with idempotent, keyed semantics
``streaming``  checkpointed Structured Streaming jobs
``plans``      the named jobs, each a function of (spark, tables_dir)
"""

__version__ = "0.1.0"
