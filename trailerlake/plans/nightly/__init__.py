"""Nightly pipeline that restates infraction and tire metrics for late-arriving data."""
