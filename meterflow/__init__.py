"""meterflow: energy-meter analytics and load forecasting as Spark DataFrame jobs.

The package turns raw meter exports, building workbook rows and hourly zone
loads into clean per-series tables, derives time features, finds spikes and
sustained drop-offs, trains pooled random forests with MLlib, forecasts load
and keeps forecast logs.  Every job works on many series at once, keyed by
``series_id``.

Layout:

* ``sources``   - declared schemas, table readers, ingest jobs and log sinks
* ``functions`` - column expressions (time parsing, calendar parts, labels)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, ordered
  series operations, resampling, events, models)
* ``plans``     - end-to-end jobs of the form ``job(spark, source_dir)``
* ``streaming`` - Structured Streaming versions of the ingest and alert jobs
"""

__version__ = "0.1.0"
