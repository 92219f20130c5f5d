"""Raw table schemas, batch and streaming readers, and CSV and JSON parsers."""
