"""Ingestion outcomes for an input line or message."""

LOADED = "loaded"
HEADER = "header"
MALFORMED = "malformed"
NO_ID = "no_id"
