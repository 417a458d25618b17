"""cadence: Spark-native analytics for rating catalogues, text collections and sensor streams.

Subpackages:

* ``sources``   – readers and writers: catalogue tables, CSV reports, message logs, sensor stores.
* ``functions`` – column expressions shared by operators (text cleaning, number and JSON decoding, time).
* ``operators`` – DataFrame -> DataFrame building blocks (joins, aggregates, ordered-series logic).
* ``plans``     – whole jobs over a folder of tables, one function per named query.
* ``streaming`` – Structured Streaming versions of the live views and the ingest fan-out.
"""

__version__ = "0.1.0"
