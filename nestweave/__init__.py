"""Nested records, citation similarity, social communities and training corpora on Apache Spark."""

__version__ = "0.1.0"
