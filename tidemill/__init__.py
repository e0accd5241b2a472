"""Event analytics on PySpark: ingest, anomaly detection, rollups and monitoring reports."""

__version__ = "0.1.0"
