"""Fixed timestamps used as parameters by the predefined queries."""

from datetime import UTC, datetime

# As-of time for reports; lookback windows end here.
REPORT_TIME = datetime(2025, 3, 8, tzinfo=UTC)

# Data before this cutoff is historical: it belongs to the initial load or serves as a baseline.
HISTORY_END = datetime(2025, 3, 6, tzinfo=UTC)
