"""Incremental feeds of positions to the warehouse and to the rFMS fleet-data service."""
