"""Column expressions for day intervals and calendar periods."""

from pyspark.sql import Column
from pyspark.sql.functions import expm1, log1p, trunc


def log_days(days: Column) -> Column:
    """Return ln(1 + days), the scale used for intervals in model inputs and predictions."""
    return log1p(days)


def inverse_log_days(value: Column) -> Column:
    """Convert a ``log_days`` value back to days."""
    return expm1(value.cast("double"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")
