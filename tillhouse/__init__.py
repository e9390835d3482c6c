"""A PySpark retail lakehouse that turns raw point-of-sale data into clean, monitored tables."""

__version__ = "0.2.0"
