"""tillcast: point-of-sale analytics and demand forecasting on Apache Spark.

The library turns raw receipt exports and a product catalog into a typed
sales table, an item-level fact with allocated revenue, sales / product /
calendar reports, a leakage-safe daily demand table, Spark ML demand models
and a recursive 14-day forecast with demand levels and business signals.

Layout:
  sources/    raw schemas, readers and writers
  functions/  column expressions (text cleaning, parsing, calendar, metrics)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named queries ``fn(spark, folder) -> DataFrame`` and jobs
  streaming/  Structured Streaming ingest and daily demand
"""

__version__ = "0.1.0"
