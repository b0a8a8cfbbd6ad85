"""Tire pressure and temperature readings."""
