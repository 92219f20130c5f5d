"""Data quality: schema tests, row validation, profiling, and batch and settlement audits."""
