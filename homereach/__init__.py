"""Housing affordability by ZIP code, computed with Apache Spark."""

__version__ = "0.1.0"
