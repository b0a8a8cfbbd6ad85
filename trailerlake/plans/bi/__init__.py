"""Flat extracts for the BI store, built per time window after a grace period for late data."""
