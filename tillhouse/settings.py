"""Defaults shared by the jobs."""

from datetime import date

# To keep results reproducible, jobs never derive the run date from the system clock.
# This default applies when no run date is passed.
DEFAULT_RUN_DATE = date(2026, 1, 1)


def months_before(day: date, months: int) -> date:
    """Return the first day of the month `months` calendar months before `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1)
