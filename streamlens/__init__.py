"""streamlens: keyed event-data jobs on Apache Spark.

DataFrame-in, DataFrame-out operators for sensor readings and text lines:
parsing and quarantine, routing, running and windowed aggregates, watermarks
and late data, stateful alerts, changelogs, registered SQL functions,
approximate summaries, and delivery to files, topics, key-value stores,
search indexes and JDBC tables.  Every operator is a Spark plan; the ones
that depend on arrival order stay parallel when one key holds much of the
data (see ``streamlens.operators.ordered``).
"""

__version__ = "0.1.0"
