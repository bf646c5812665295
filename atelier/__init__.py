"""Loading a marketplace's order sources into a star schema and keeping a monthly customer report current, on Spark."""

__version__ = "0.1.0"
