"""Ledgerloom: Spark data warehouse and analytics jobs for a digital-asset exchange."""

__version__ = "0.1.0"
