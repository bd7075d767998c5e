"""Keep SQL-defined tables, called insights, up to date and serve them by key, with Apache Spark."""

__version__ = "0.1.0"
