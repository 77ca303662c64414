"""Default timestamps and dates for the queries, chosen for an export from early 2024."""

from datetime import UTC, date, datetime

# The first scheduled load. Also the train/test cutoff for the ML models.
FIRST_RUN = datetime(2024, 2, 12, tzinfo=UTC)
# The run 15 minutes after the exported log ends.
LAST_RUN = datetime(2024, 2, 26, 18, 15, tzinfo=UTC)
SCHEDULED_RUNS = (FIRST_RUN, LAST_RUN)
# The time by which all exported topic messages have arrived.
TOPICS_DRAINED = datetime(2024, 3, 4, tzinfo=UTC)
MONITORING_STARTED = datetime(2024, 3, 1, tzinfo=UTC)
# Loads that run within the time range of the exported topic messages.
LOADS_WHILE_STREAMING = (
    datetime(2024, 2, 26, 18, 20, tzinfo=UTC),
    datetime(2024, 2, 29, 12, tzinfo=UTC),
    datetime(2024, 3, 3, 23, 50, tzinfo=UTC),
)
FRESHNESS_CHECKS = tuple(LAST_RUN.replace(minute=minute) for minute in (5, 15, 45))

TODAY = LAST_RUN.date()
LAST_FULL_WEEK = date(2024, 2, 19)
