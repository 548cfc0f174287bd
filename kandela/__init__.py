"""kandela: exchange trades to OHLCV candlesticks on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with thin readers
and writers around them.  The same candle aggregate serves batch jobs and
Structured Streaming queries, so a backfill and a live stream agree by
construction.

Subpackages:

* ``functions``  column expressions (time conversion, ISO text, JSON codec)
* ``sources``    readers for trade files, CSV lines, the trade topic and the
                 candle store
* ``sinks``      writers for Parquet tables, the trade topic and the candle store
* ``operators``  candles, validation, de-duplication, ranking, chart buckets and
                 candle-store maintenance
* ``streaming``  checkpointed streaming jobs (final, live and revision candles,
                 late-trade side output, topic publishing and landing)
* ``plans``      end-to-end batch jobs that take a folder of tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
