"""loadcast: per-host CPU-load forecasting on Apache Spark.

The package turns raw metric messages into per-host time series, keeps their
history, fits a trend-plus-seasonality model for every host in parallel, and
publishes versioned models and forecasts.  Everything is expressed with
DataFrames, Spark SQL and Structured Streaming:

* ``sources``   – explicit schemas and readers for the raw tables and streams.
* ``functions`` – column expressions (strict number parsing, wall-clock time,
  Fourier terms) and SQL-callable functions.
* ``operators`` – DataFrame -> DataFrame building blocks (flattening, windows,
  retrain cycles, model fitting, forecasting, reports).
* ``plans``     – batch jobs that read tables from a data folder and return a
  DataFrame, one per published job.
* ``streaming`` – Structured Streaming jobs with checkpoints.
"""

__version__ = "0.1.0"
