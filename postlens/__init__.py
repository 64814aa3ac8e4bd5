"""Text analytics for community posts on Apache Spark."""

__version__ = "0.1.0"
