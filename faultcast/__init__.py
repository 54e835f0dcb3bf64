"""Error-log analytics and failure prediction for a fleet of machines, on Spark."""

__version__ = "0.1.0"
