"""Time range filters that prune a scan to the hours covered by a batch."""

from datetime import timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirehouse.functions.times import HOUR, to_micros, time_bucket_index

MAX_LISTED_HOURS = 100


def build_time_range_filter(
    df: DataFrame, time: str, margin: timedelta = timedelta()
) -> Column:
    """Build a filter on `time` that keeps nulls and all values within `margin` of one in `df`.

    The filter is a few range predicates, so a scan of time-sorted files can skip most row groups.
    A late-arriving row adds only its own hour. Only the latest `MAX_LISTED_HOURS` hours are listed;
    once that limit is reached, all earlier timestamps pass.
    """
    distinct_hours = (
        df.select(time_bucket_index(time, HOUR).alias("hour")).dropna().distinct()
    )
    hours = sorted(
        row.hour
        for row in distinct_hours.orderBy(F.desc("hour")).take(MAX_LISTED_HOURS)
    )

    def is_before(hour: int, offset: timedelta) -> Column:
        return F.col(time) < F.timestamp_micros(
            F.lit(hour * to_micros(HOUR) + to_micros(offset))
        )

    conditions = [F.col(time).isNull()]
    if len(hours) == MAX_LISTED_HOURS:
        conditions.append(is_before(hours[0], margin))
    for _, group in groupby(
        enumerate(hours), lambda indexed_hour: indexed_hour[1] - indexed_hour[0]
    ):
        consecutive_hours = [hour for _, hour in group]
        conditions.append(
            ~is_before(consecutive_hours[0], -margin)
            & is_before(consecutive_hours[-1] + 1, margin)
        )
    return reduce(or_, conditions)
