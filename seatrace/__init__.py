"""seatrace: vessel-traffic and market time-series analytics on Spark.

The package turns raw AIS radio logs into typed message, position and voyage
tables, derives fleet activity (mean speed, idle and moving vessel counts per
day), and relates those daily series to market prices with correlograms,
autocorrelation, vector autoregression and ARX-EGARCH volatility models.

Every operator is a lazy function from DataFrames to DataFrames, expressed with
built-in Spark SQL functions so that Catalyst can push filters and prune
columns down to the scan.  Python workers are used only for small per-series
numerical solves (model fits), never in the decode path.

Layout:

- ``functions``  column-expression builders (NMEA checksum, six-bit fields, dates)
- ``sources``    readers and writers (log tables, text trees, CSV, JSON, stores)
- ``operators``  DataFrame operators (decode, fleet, series, correlation, models)
- ``plans``      named jobs that read a folder of tables and return a result
- ``streaming``  incremental and Structured Streaming jobs over arriving log lines
"""

__version__ = "0.1.0"
