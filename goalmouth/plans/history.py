"""Split historical data into consecutive batches for incremental backfills."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_batch_date(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split into ``num_splits`` ranges of whole batch dates, oldest first. Some may be empty."""
    return _split_into_equal_periods(
        df, "batch_date", num_splits, F.unix_date, F.date_from_unix_date
    )


def split_by_timestamp(
    df: DataFrame, timestamp_col: str, num_splits: int
) -> list[DataFrame]:
    """Split into ``num_splits`` ranges of a non-null timestamp, oldest first. Some may be empty."""
    return _split_into_equal_periods(
        df, timestamp_col, num_splits, F.unix_micros, F.timestamp_micros
    )


def _split_into_equal_periods(
    df: DataFrame,
    time_col: str,
    num_splits: int,
    to_epoch: Callable[[Column], Column],
    from_epoch: Callable[[Column], Column],
) -> list[DataFrame]:
    min_epoch, max_epoch = df.agg(
        to_epoch(F.min(time_col)), to_epoch(F.max(time_col))
    ).first()
    if min_epoch is None:
        return [df] * num_splits
    # Convert the bounds to the column's type so that each filter is pushed down to the scan.
    bound_indices = range(num_splits + 1)
    bounds = [
        from_epoch(F.lit(min_epoch + (max_epoch - min_epoch + 1) * i // num_splits))
        for i in bound_indices
    ]
    time_value = F.col(time_col)
    return [
        df.filter((time_value >= start) & (time_value < end))
        for start, end in pairwise(bounds)
    ]
