"""Readers of the landing zone and the store."""
