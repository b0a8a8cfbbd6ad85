"""Job run logging and state persistence between runs."""
