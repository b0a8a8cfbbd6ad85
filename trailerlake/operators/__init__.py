"""General-purpose DataFrame operators. None requires all rows of a key in a single task."""
