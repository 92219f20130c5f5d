"""Staging views, the trade and transfer fact tables, and derived activity and profile tables."""
