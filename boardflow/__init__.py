"""Change data capture (CDC) pipelines and analytics for a job board, built on Apache Spark."""

__version__ = "0.1.0"
