"""pricelake: commodity-price and exchange-rate time series as Spark DataFrame jobs.

The package turns stored feed responses (HTML, JSON, XML, CSV) into typed
observations, merges landed batches into histories under per-feed revision
rules (in batch or with Structured Streaming), converts currencies, fills
calendars, aggregates, and runs diagnostics and forecasts over many series at
once.  Every operator is a plain function ``DataFrame -> DataFrame`` built from
built-in Spark SQL expressions; Python runs on executors only where a fit or a
nested-markup parse genuinely needs it.
"""

__version__ = "0.1.0"
