"""The standard jobs, with dates and versions configured for the sample data recorded in late January 2024."""

from datetime import UTC, datetime

AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
CUTOVER = datetime(2024, 1, 24, tzinfo=UTC)
TEST_FROM = datetime(2024, 1, 27, tzinfo=UTC)
SCORE_FROM, SCORE_TO = "2024-01-25", "2024-01-29"
