"""voltsift: anomaly detection on multivariate meter time series, built on Spark.

Readings are loaded from CSV lines, telemetry messages, Parquet or JDBC, cleaned
and normalised with DataFrame expressions, and scored with a reproducible,
distributed isolation forest: per meter over a whole table, over the latest or
last-arrived readings, over sliding windows, or continuously with Structured
Streaming. Results come back as DataFrames (flagged readings, rates,
histograms, timelines, envelopes) so that they can be joined, written or charted.
"""

__version__ = "0.1.0"
