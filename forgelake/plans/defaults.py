"""Default reference timestamps for plans.

Snapshots are static, so filtering by the current time would match no rows. These suit a mid-March 2025 snapshot.
"""

from datetime import UTC, datetime

DASHBOARD_TIME = datetime(2025, 3, 16, 20, 30, tzinfo=UTC)
LOAD_TIME = datetime(2025, 3, 19, 0, 30, tzinfo=UTC)

LAST_WEEK_START = datetime(2025, 3, 10, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 13, tzinfo=UTC)
FORECAST_START = datetime(2025, 3, 14, tzinfo=UTC)

ARCHIVE_ADDRESS = "https://archive.example.test"
