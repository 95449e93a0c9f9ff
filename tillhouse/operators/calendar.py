"""Date spine helpers for daily and monthly time series."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_date_gaps(
    series: DataFrame, period: str, step: Literal["day", "month"]
) -> DataFrame:
    """Add a row of nulls for every date missing between the series' first and last `period`."""
    dates = F.sequence(F.min(period), F.max(period), F.expr(f"interval 1 {step}"))
    date_spine = series.agg(dates.alias("dates")).select(
        F.explode("dates").alias(period)
    )
    return date_spine.join(series, period, "left")


def broadcast_dates(dates: DataFrame) -> DataFrame:
    """Broadcast a table with one narrow row per date. Its size doesn't depend on sales volume."""
    return F.broadcast(dates)
