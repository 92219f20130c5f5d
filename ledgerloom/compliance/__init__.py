"""Compliance analytics: large transactions, suspicious patterns and transfer graph analysis."""
