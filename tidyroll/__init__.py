"""Clean, deduplicate and audit a training programme's records with Apache Spark."""

__version__ = "0.1.0"
