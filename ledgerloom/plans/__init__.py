"""Multi-table pipelines: full builds, incremental refreshes and restatements."""
