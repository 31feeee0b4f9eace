"""Apache Spark pipelines that turn stored rental-listing pages into rankings and market metrics."""

__version__ = "0.1.0"
