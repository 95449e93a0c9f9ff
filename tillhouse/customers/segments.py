"""Rule-based customer segmentation and scoring from recency, frequency and spend (RFM)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_match


@dataclass(frozen=True)
class RfmThresholds:
    """Inclusive thresholds for scores 5, 4, 3 and 2: max recency, min frequency and min spend."""

    recency: tuple[int, ...] = (30, 60, 90, 180)
    frequency: tuple[int, ...] = (20, 10, 5, 2)
    spend: tuple[int, ...] = (5000, 2000, 1000, 500)


RFM_THRESHOLDS = RfmThresholds()

# Rules in order of precedence: (name, max days since last order, min orders, max orders).
# A recent customer with exactly two orders matches none of the first four and is 'At Risk'.
SEGMENT_RULES = (
    ("Champions", 30, 10, None),
    ("Loyal Customers", 30, 5, None),
    ("Potential Loyalists", 90, 3, None),
    ("New Customers", 90, 1, 1),
    ("At Risk", 180, 1, None),
    ("Cant Lose Them", 365, 1, None),
)
LOST_SEGMENT = "Lost"


def days_since(date_col: Column | str, run_date: date) -> Column:
    """Return the days from `date_col` to `run_date`; negative for dates after the run date."""
    return F.datediff(F.lit(run_date), date_col)


def segment(recency: Column, frequency: Column) -> Column:
    """Return the first segment whose rule the customer matches."""
    rules = []
    for name, max_days, min_orders, max_orders in SEGMENT_RULES:
        in_range = (
            frequency >= min_orders
            if max_orders is None
            else frequency.between(min_orders, max_orders)
        )
        rules.append(((recency <= max_days) & in_range, name))
    return first_match(rules, LOST_SEGMENT)


def rfm_score(
    recency: Column,
    frequency: Column,
    spend: Column,
    thresholds: RfmThresholds = RFM_THRESHOLDS,
) -> Column:
    """Return the RFM score as three digits from 1 to 5, where '555' is the best."""
    return F.concat(
        _score_digit([recency <= threshold for threshold in thresholds.recency]),
        _score_digit([frequency >= threshold for threshold in thresholds.frequency]),
        _score_digit([spend >= threshold for threshold in thresholds.spend]),
    )


def _score_digit(conditions: list[Column]) -> Column:
    return first_match(zip(conditions, "5432", strict=True), "1")
