"""Column functions shared by the analyses: tag parsing, UTC periods, text."""

from forumlake.functions.periods import epoch_seconds, utc_day, utc_month, utc_week, utc_year
from forumlake.functions.tags import split_tags

__all__ = ["epoch_seconds", "split_tags", "utc_day", "utc_month", "utc_week", "utc_year"]
