"""quayside: turn raw file deliveries into clean, keyed tables with Spark.

The library reads a landing folder's deliveries (CSV lines, XML records and
workbook cells), maps their columns to a target schema, checks types, keys and
configured rules, quarantines rejected rows, and upserts the rest by primary key
into a snapshot table, in batch or as a Structured Streaming job. Every step is
a DataFrame operator; the jobs in ``quayside.plans`` and ``quayside.streaming``
compose them.
"""

__version__ = "0.1.0"
