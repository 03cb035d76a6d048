"""postlens: social-post text analytics on Apache Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from
built-in Spark SQL expressions, so Catalyst can prune columns, push filters
into the Parquet scan and plan partial aggregations.  The sub-packages are:

* ``functions``  column expressions (tokenizer, cleaning chain, time parsing)
* ``sources``    table, feed and word-list readers plus file sinks
* ``operators``  the analyses themselves
* ``plans``      runnable jobs: read a table folder, run, write results
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
