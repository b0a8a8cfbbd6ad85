"""Driving conduct: lateral acceleration, harsh braking and speeding."""
