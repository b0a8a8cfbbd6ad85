"""Notices of positions delivered to a partner through another channel, so reports can skip them."""
