"""mfpulse: mutual-fund analytics on Spark.

Operators are lazy ``DataFrame -> DataFrame`` functions grouped by concern:

* ``mfpulse.sources``   - raw table scans, NAV service payloads, sinks
* ``mfpulse.functions`` - column expressions (parsing, statistics, ordering)
* ``mfpulse.operators`` - cleaning, star schema, performance, risk, investors,
  portfolio, reporting and data-quality operators
* ``mfpulse.plans``     - end-to-end jobs from a folder of raw tables
* ``mfpulse.streaming`` - incremental and streaming maintenance of NAV and
  transaction results
"""

__version__ = "0.1.0"
