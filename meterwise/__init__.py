"""meterwise: electricity-distribution analytics on Apache Spark.

Modules: ``schema`` (declared table schemas), ``session`` (session defaults and
the shared checkpoint folder), ``sources`` (reading tables, publishing
snapshots), ``functions`` (column rules and the canonical reading view),
``operators`` (DataFrame operators per domain), ``plans`` (named jobs over a
tables folder) and ``streaming`` (Structured Streaming forms).
"""

__version__ = "0.1.0"
