"""The monitoring document: all telemetry for a position, in the partner export format."""
