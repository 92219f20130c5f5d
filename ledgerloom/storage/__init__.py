"""Storage layer: Parquet tables with atomic commits, and shared scratch space."""
