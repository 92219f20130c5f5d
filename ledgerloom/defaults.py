"""Default run timestamps for jobs.

Jobs take the run time as an argument and never read the system clock, so runs are reproducible.
Warehouse maintenance commands pass the current time unless it is overridden.
"""

from datetime import UTC, datetime

RUN_TIME = datetime(2025, 4, 1, tzinfo=UTC)
REFRESH_TIME = datetime(2025, 4, 4, tzinfo=UTC)
