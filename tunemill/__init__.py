"""A PySpark data lake, warehouse and reporting jobs for a music streaming service."""

__version__ = "0.2.0"
