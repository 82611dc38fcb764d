"""hothouse: greenhouse sensor-telemetry analytics on Apache Spark.

The package turns raw greenhouse telemetry (a JSON message feed, reading files
landed in hourly folders, a CSV sensor sales report and CRM customer files)
into a star schema, a Parquet lake of daily per-sensor averages, quality
reports and analyst queries.  Every job is a declarative DataFrame plan so that
Catalyst and adaptive query execution choose the physical strategy.

Layout:
    sources/    readers for the raw inputs, batch and streaming
    functions/  column expressions (measure parsing, time parts, message enrichment)
    operators/  DataFrame -> DataFrame transforms (star schema, metrics, diagnostics)
    plans/      multi-step jobs that write tables (warehouse load, lake, incremental)
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"
