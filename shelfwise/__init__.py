"""shelfwise: retail star-schema analytics on Apache Spark.

The package turns raw store, product, customer and sale tables into cleaned
tables, quality reports, business reports, dashboard figures and streaming
aggregates. Every job is a function from DataFrames to DataFrames built from
native Spark expressions, so Catalyst plans it and the executors run it.

Layout:
  sources/    table readers (Parquet, CSV, raw upload lines, JDBC) and sinks
  functions/  column-expression helpers (exact ratios, title case, dates, money)
  operators/  reusable table operators (cleaning, checks, ranking, sampling)
  plans/      business jobs composed from operators (reports, slices, loads)
  streaming/  Structured Streaming jobs over landing sale rows
"""

__version__ = "0.1.0"
