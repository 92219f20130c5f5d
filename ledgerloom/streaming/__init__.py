"""Structured Streaming queries that keep stored tables up to date.

Rows may arrive out of order, duplicated or arbitrarily late, so no query uses a watermark.
Each ``start_*`` function takes streaming DataFrames with the raw schemas, from any source.
"""
