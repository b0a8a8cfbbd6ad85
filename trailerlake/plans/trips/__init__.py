"""Trip segmentation and per-trip aggregations."""
