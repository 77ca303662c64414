"""E-commerce event analytics on Apache Spark: from JSON topics to a tested star schema."""

__version__ = "0.1.0"
