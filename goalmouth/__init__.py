"""Football analytics on Spark: load a statistics feed into a star schema and query it."""

__version__ = "0.1.0"
