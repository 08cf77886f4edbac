"""wordtide: word counting over text-line topics on Apache Spark.

The library reads records of a text-line topic (Kafka's record schema, as a
stream or as a batch table), splits lines into Unicode words and keeps three
counts per word: an all-time total, counts per 60-second tumbling window and
counts per session of activity with a 20-second gap.  Readers look those counts
up, list ranges and sessions, raise threshold alerts and render report lines.

Everything is expressed with DataFrame operators so that Catalyst plans and
Spark distributes the work; see ``wordtide.plans`` for the ready-made jobs.
"""

__version__ = "0.1.0"
