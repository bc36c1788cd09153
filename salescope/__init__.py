"""salescope: CRM and marketing analytics on Spark DataFrames.

The package turns three raw CRM exports (fanned-out deal rows, a call log
and geocoded city aggregates) into curated tables and the four reports a
sales team reads every day: deals, calls, marketing and geography.

Layout:

* ``functions``  column expressions (text parsing, safe division, rounding)
* ``sources``    declared schemas, export readers and table writers
* ``operators``  lazy ``DataFrame -> DataFrame`` building blocks
* ``plans``      runnable jobs ``job(spark, data_dir)`` over an export folder
* ``streaming``  Structured Streaming jobs over exports arriving in batches
"""

__version__ = "0.1.0"
