"""Load, validate and analyse a retail star-schema warehouse on Apache Spark."""

__version__ = "0.1.0"
