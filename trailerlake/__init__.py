"""Batch and streaming jobs for trailer telematics, written for Apache Spark."""

__version__ = "0.1.0"
