"""cairn: raw files to curated tables with PySpark.

Loaders for delimited, JSON and Parquet files, document flattening, star-schema
reports, event-log enrichment with location and local time, batch and streaming
merges, point-in-time reads from change history, route and distance measures,
data-quality checks and classifiers, all expressed with the DataFrame, Spark SQL,
Structured Streaming and MLlib APIs.
"""

__version__ = "0.1.0"
