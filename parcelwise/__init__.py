"""parcelwise: building-permit and property-assessment analytics on Spark.

The package turns raw permit and assessment records into typed tables, data-quality
profiles, a neighbourhood-by-month mart, neighbourhood clusters, per-cluster permit
forecasts and a property value model, all as DataFrame and MLlib operations.

Layout:

- ``functions``  column expressions: text keys, lenient number and date parsing, transforms
- ``sources``    reading raw records, the table catalog, CSV export, raw-file inventory
- ``operators``  DataFrame -> DataFrame building blocks (cleaning, marts, quality, models)
- ``plans``      end-to-end jobs and query entry points taking ``(spark, data_dir)``
- ``streaming``  Structured Streaming ingest, upsert and incremental aggregation
"""

__version__ = "0.1.0"
