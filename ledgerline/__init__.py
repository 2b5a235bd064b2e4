"""ledgerline: retail-banking data pipelines on Apache Spark.

The package lands raw CSV feeds of a bank (bronze), cleans, validates,
deduplicates and historises them (silver), and publishes analytical tables
(gold).  Every job is a function from DataFrames to a DataFrame built with
Spark's DataFrame API, so Catalyst plans and distributes the work.

Sub-packages:

* ``functions`` - column expressions: trimming, parsing with rescue, geo math.
* ``operators`` - reusable DataFrame operators: landing, quality rules,
  deduplication, late-row filtering, skew-safe ordered windows, SCD Type 2.
* ``plans``     - the bank's datasets, one module per domain.
* ``sources``   - feed readers and the CSV landing reader (header drift,
  bad records).
* ``streaming`` - incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
