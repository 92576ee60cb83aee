"""cardledger: card-transaction authorisation, settlement and rescoring on Spark.

The package is a library of DataFrame transformations with I/O at the edges:

* ``functions``  Column expressions: ZIP extraction, the four decline rules,
  credit usage, score and limit adjustment, text parsing, JSON messages.
* ``operators``  DataFrame -> DataFrame building blocks: card profile,
  per-card authorisation fold, settlement, keyed updates, feed decoding,
  bounded-memory sketches.
* ``sources``    Readers and writers: Parquet tables, header CSV, JDBC,
  topic messages (Kafka or a folder of message records).
* ``streaming``  Structured Streaming authorisation with per-card state,
  live balance tables and event-time aggregates.
* ``plans``      Named queries and jobs that compose the above, each a
  function of ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
