"""Build, maintain and query an order-to-cash star schema with PySpark."""

__version__ = "0.1.0"
