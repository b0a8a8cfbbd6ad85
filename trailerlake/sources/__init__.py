"""Schemas, readers and writers for source tables, stored tables, databases and topics."""
