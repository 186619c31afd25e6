"""A retail sales lakehouse on PySpark: from uploaded workbooks to marts, views and models."""

__version__ = "0.1.0"
