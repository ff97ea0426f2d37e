"""Date arithmetic shared by features and reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, explode, expr, lit, sequence, trunc

DAYS_PER_WEEK = 7


def trailing_window_agg(
    agg_sql: str,
    partition_cols: Sequence[str],
    max_days_back: int | None,
    min_days_back: int = 1,
) -> Column:
    """Evaluate `agg_sql` per partition over the rows dated `date - max_days_back` to `date - min_days_back`.

    If `max_days_back` is None, the frame has no lower bound. The window is written in SQL because only SQL allows
    a range frame to be ordered by a date column, which lets it share a sort with other windows.
    """
    if max_days_back is not None and max_days_back < min_days_back:
        raise ValueError("a look-back window needs at least one day")
    frame = f"RANGE BETWEEN {max_days_back or 'UNBOUNDED'} PRECEDING AND {min_days_back} PRECEDING"
    return expr(
        f"{agg_sql} OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY date {frame})"
    )


def is_in_lookback_window(as_of_date: Column, days: int) -> Column:
    """Check whether `date` is between `as_of_date - days` and `as_of_date - 1`, inclusive."""
    return col("date").between(date_sub(as_of_date, days), date_sub(as_of_date, 1))


def explode_range(start: int, end: int) -> Column:
    """Generate one row per integer from `start` to `end`, inclusive."""
    return explode(sequence(lit(start), lit(end)))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
