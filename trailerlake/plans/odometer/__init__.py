"""Cumulative distance per vehicle, adjusted for device odometer resets."""
